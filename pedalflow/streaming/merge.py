"""The ordered merge as a stream: producer slots arrive in any order, and a row of the merge is
written, with its position, as soon as no producer can still place a row before it.

A producer's contiguous prefix is its slots 1..k with none missing. Runs are meant to ascend, so the
values a producer may still add are at least its floor: the largest value in that prefix (0 with none).
A producer whose end marker lies inside its prefix has finished and has no floor. A kept row is
final when its producer's slots up to it are all known (so it cannot turn out to be a stray) and
its value is below every floor. As long as runs ascend, every newly final row orders after every row
already written and positions simply continue. Where one does not, the rows from its place on are
written again with their new positions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.operators.positions import with_global_positions
from pedalflow.operators.scan import number_bucket, running_sums
from pedalflow.plans.runs import END_OF_RUN, MERGE_COLUMNS, MERGE_ORDER
from pedalflow.session import run_folder
from pedalflow.sources.schemas import RUNS
from pedalflow.sources.streams import read_table_stream
from pedalflow.sources.tables import read_table
from pedalflow.streaming.runner import BatchOutput, not_replaced, run_batches

PRODUCERS = "producer bigint, known_through bigint, top bigint, end_seq bigint"
MERGED = "position bigint, value bigint, producer bigint, seq bigint"
EXTENT = "start bigint, n bigint"  # the value from which on a batch's rows replace earlier ones; all rows
NO_FLOOR = 9223372036854775807


def _kept(df: DataFrame) -> DataFrame:
    return df.filter((F.col("value") >= 0) & (F.col("end_seq").isNull() | (F.col("seq") < F.col("end_seq"))))


def _standing(output: BatchOutput) -> DataFrame:
    return not_replaced(output.rows("merged"), output.rows("extent"), "value")


def _place(output: BatchOutput, rows: DataFrame, already: int) -> tuple[DataFrame, int | None]:
    """``rows`` with their positions in the merge, and with them the rows already written that they shift.

    Also returns the smallest value among them. Written rows are sorted by value, so that only files with
    values from there on are read."""
    start = rows.agg(F.min("value")).first()[0]
    if start is None:
        return output.spark.createDataFrame([], MERGED), None
    shifted = _standing(output).where(F.col("value") >= start)
    before = already - shifted.count()
    placed = with_global_positions(rows.unionByName(shifted.drop("position")), MERGE_ORDER)
    return placed.withColumn("position", F.col("position") + before).select(*MERGE_COLUMNS), start


def merge_runs_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    finish: bool = True,
    max_files_per_trigger: int | None = None,
    expected_producers: list[int] | None = None,
    bucket_width: int = 4096,
) -> DataFrame:
    """Consume producer slots as a stream and write each merged row once its place is final.

    Kept between batches: per producer the end of its contiguous prefix, the largest kept value in it and
    its end marker (``producers``); slots that arrived beyond a gap (``pending``); and kept values already
    in a prefix but not yet final (``held``).

    Every producer holds the merge back from the start: those of ``expected_producers``, by default all
    in the stored table. Returns the rows written, and at the end of the input (``finish``) the rest."""
    out_dir = out_dir or run_folder(spark, "merge_runs_stream")
    stream = read_table_stream(spark, data_dir, "runs", max_files_per_trigger).dropDuplicates(["producer", "seq"])
    if expected_producers is None:
        producers = read_table(spark, data_dir, "runs").select("producer").distinct()
    else:
        producers = spark.createDataFrame([(int(p),) for p in expected_producers], "producer bigint")
    listed = f"{run_folder(spark, 'merge_runs_stream')}/producers"
    producers.write.parquet(listed)

    def step(rows: DataFrame, output: BatchOutput) -> None:
        before = output.latest("producers")
        slots = output.latest("pending").unionByName(rows.select("producer", "seq", "value"))
        slots = slots.join(before.select("producer", "known_through"), on="producer", how="left").withColumn(
            "known_through", F.coalesce(F.col("known_through"), F.lit(0))
        ).filter(F.col("seq") > F.col("known_through"))
        # Slots that continue a producer's prefix: the n-th slot after the prefix has seq prefix + n.
        numbered = running_sums(slots, ["producer"], ["seq"], number_bucket(F.col("seq"), bucket_width), {"_n": F.lit(1)})
        numbered = numbered.withColumn("_next", F.col("_n") == F.col("seq") - F.col("known_through"))
        numbered = numbered.persist(StorageLevel.MEMORY_AND_DISK)
        grown = numbered.filter("_next").groupBy("producer").agg(
            F.max("seq").alias("_kt"), F.min(F.when(F.col("value") == END_OF_RUN, F.col("seq"))).alias("_end")
        )
        every = spark.read.schema("producer bigint").parquet(listed).join(before, on="producer", how="full")
        prods = every.join(grown, on="producer", how="full").select(
            "producer",
            F.greatest(F.coalesce("known_through", F.lit(0)), F.coalesce("_kt", F.lit(0))).alias("known_through"),
            "top",
            F.least("end_seq", "_end").alias("end_seq"),
        )
        ends = prods.select("producer", "end_seq")
        absorbed = _kept(numbered.filter("_next").select("producer", "seq", "value").join(ends, on="producer", how="left"))
        tops = absorbed.groupBy("producer").agg(F.max("value").alias("_top"))
        prods = prods.join(tops, on="producer", how="left").withColumn("top", F.greatest("top", "_top"))
        output.write("producers", prods)
        done = F.col("end_seq").isNotNull() & (F.col("end_seq") <= F.col("known_through"))
        floor = output.written("producers").select(F.min(F.when(done, F.lit(NO_FLOOR)).otherwise(F.coalesce("top", F.lit(0))))).first()[0]
        ready = F.col("value") < F.lit(floor)
        candidates = output.latest("held").unionByName(absorbed.select("producer", "seq", "value"))
        output.write("held", candidates.filter(~ready))
        waiting = numbered.filter(~F.col("_next")).join(ends, on="producer", how="left")
        output.write("pending", waiting.filter(F.col("end_seq").isNull() | (F.col("seq") <= F.col("end_seq"))))
        already = output.latest("extent").agg(F.max("n")).first()[0] or 0
        merged, start = _place(output, candidates.filter(ready), already)
        output.write("merged", merged.sortWithinPartitions("value"))
        fresh = output.written("merged")
        kept_before = already if start is None else fresh.agg(F.min("position") - 1).first()[0]
        output.write("extent", spark.createDataFrame([(NO_FLOOR if start is None else start, kept_before + fresh.count())], EXTENT))
        numbered.unpersist()

    tables = {"producers": PRODUCERS, "held": RUNS, "pending": RUNS, "merged": MERGED, "extent": EXTENT}
    output = run_batches(stream, out_dir, tables, step)
    written = _standing(output).select(*MERGE_COLUMNS)
    if not finish:
        return written
    # Past the last gap an end marker still ends its run.
    pending = output.latest("pending")
    late_ends = pending.where(F.col("value") == END_OF_RUN).groupBy("producer").agg(F.min("seq").alias("end_seq"))
    rest = _kept(pending.join(late_ends, "producer", "left")).select("producer", "seq", "value").unionByName(output.latest("held"))
    last, start = _place(output, rest, output.latest("extent").agg(F.max("n")).first()[0] or 0)
    return written if start is None else written.where(F.col("value") < start).unionByName(last)
