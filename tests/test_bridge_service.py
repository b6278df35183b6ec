"""Bridge service audits against plain versions on small crowded logs."""

import random

from pedalflow.plans import bridge_service
from pedalflow.plans.sql import reference_sql
from tests.compare import assert_same
from tests.tables import at, write_tables


def crowded_log(seed: int) -> list[dict]:
    """A log with many ties, empty and reversed intervals, long stays, missing times and repeated rows."""
    rng = random.Random(seed)
    rows = []
    for i in range(160):
        request = rng.randrange(0, 9000, rng.choice((1, 600)))
        enter = None if rng.random() < 0.15 else request + rng.choice((0, 1, 30, 600, 4000, -20))
        leave = None if enter is None or rng.random() < 0.1 else enter + rng.choice((-5, 0, 10, 600, 600, 3600, 20000))
        rows.append(dict(crossing_id=i, bridge=rng.choice((1, 1, 1, 2)), entity=i, kind=rng.choice(("north", "south", "pedestrian")),
                         request_ts=at(request), enter_ts=None if enter is None else at(enter), exit_ts=None if leave is None else at(leave)))
    return rows + rows[::9]


def test_audits_of_crowded_bridges(spark):
    for seed in range(3):
        folder = write_tables(spark, crossings=crowded_log(seed))
        for name in ("starvation_audit", "violation_hours", "bridge_stalls", "bridge_turns"):
            assert_same(getattr(bridge_service, name)(spark, folder), folder, reference_sql(name))
        assert_same(bridge_service.starvation_audit(spark, folder, slice_seconds=60), folder, reference_sql("starvation_audit"))
        assert_same(bridge_service.bridge_stalls(spark, folder, bucket_seconds=60), folder, reference_sql("bridge_stalls"))


def test_bridge_in_order_overtakes_nobody(spark):
    rows = [dict(crossing_id=i, bridge=1, entity=i, kind="north", request_ts=at(i * 100), enter_ts=at(i * 100 + 5000), exit_ts=None) for i in range(300)]
    out = bridge_service.starvation_audit(spark, write_tables(spark, crossings=rows))
    assert out.count() == 300 and out.where("overtaken_by + by_other_kinds > 0").isEmpty()


def test_empty_log(spark):
    folder = write_tables(spark, crossings=[])
    for name in ("starvation_audit", "violation_hours", "bridge_stalls", "bridge_turns"):
        assert getattr(bridge_service, name)(spark, folder).isEmpty()
