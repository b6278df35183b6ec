"""Monthly JSON exports: declared schema, month from the file name, quarantine, partition rerun."""

import json
import os

from pyspark.sql import functions as F

from pedalflow.plans.trips import tag_months
from pedalflow.sources.trip_files import read_monthly_json, read_trip_table, split_by_month_file, write_trip_table


def write_export(folder, name, records):
    with open(os.path.join(folder, name), "w") as out:
        for r in records:
            out.write(json.dumps(r) + "\n")


def test_monthly_exports_round_trip(spark, tmp_path):
    exports = tmp_path / "exports"
    exports.mkdir()
    write_export(exports, "201901_rides.json", [{"trip_id": 1, "ageRange": 0, "idplug_station": 5, "travel_time": 60},
                                               {"trip_id": 2, "ageRange": None, "travel_time": 10}])
    write_export(exports, "201912_usage_log.json", [{"trip_id": 3, "ageRange": 6, "idunplug_station": 57, "travel_time": 86400,
                                                     "unplug_hourTime": "2019-11-30T23:00:00Z"}])
    write_export(exports, "extra_rides.json", [{"trip_id": 4, "ageRange": 1, "travel_time": 5}])
    trips = read_monthly_json(spark, [str(exports / n) for n in sorted(os.listdir(exports))])
    assert trips.schema["travel_time"].dataType.typeName() == "long"
    good, bad = split_by_month_file(trips, tag_months)
    out = str(tmp_path / "out")
    write_trip_table(good, bad, out)
    table = {r.trip_id: (r.month, r.season) for r in read_trip_table(spark, out).collect()}
    assert table == {1: (1, "winter"), 2: (1, "winter"), 3: (12, "autumn")}
    assert [r.trip_id for r in spark.read.parquet(f"{out}/quarantine").collect()] == [4]

    # A rerun of January replaces its partition and leaves December alone.
    january = good.filter(F.col("month") == 1).filter(F.col("trip_id") == 1)
    write_trip_table(january, bad.limit(0), out)
    assert sorted(r.trip_id for r in read_trip_table(spark, out).collect()) == [1, 3]


def test_trip_file_stream_replaces_a_redelivered_file(spark, tmp_path):
    from pedalflow.streaming.trip_files import ingest_trip_files

    landing, out = tmp_path / "landing", str(tmp_path / "out")
    january = landing / "source_file=201901_rides.json"
    january.mkdir(parents=True)
    write_export(january, "delivery-1.json", [{"trip_id": 1, "ageRange": 0, "travel_time": 60},
                                              {"trip_id": 2, "ageRange": 1, "travel_time": 70}])
    first = ingest_trip_files(spark, str(landing), out)
    assert sorted(r.trip_id for r in first.collect()) == [1, 2]

    # After a stop: January is delivered again whole (now one record) and February lands.
    write_export(january, "delivery-2.json", [{"trip_id": 1, "ageRange": 0, "travel_time": 61}])
    february = landing / "source_file=201902_rides.json"
    february.mkdir()
    write_export(february, "delivery-1.json", [{"trip_id": 3, "ageRange": 2, "travel_time": 80}])
    odd = landing / "source_file=backfill_2019.json"
    odd.mkdir()
    write_export(odd, "delivery-1.json", [{"trip_id": 4, "ageRange": 2, "travel_time": 5}])
    second = ingest_trip_files(spark, str(landing), out)
    assert sorted((r.trip_id, r.month, r.travel_time) for r in second.collect()) == [(1, 1, 61), (3, 2, 80)]
    assert [r.trip_id for r in spark.read.parquet(f"{out}/quarantine").collect()] == [4]


def test_trip_file_stream_keeps_all_parts_of_a_delivery(spark, tmp_path):
    from pedalflow.streaming.trip_files import ingest_trip_files

    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    rows = spark.range(90).selectExpr("id AS trip_id", "1L AS ageRange", "60L AS travel_time", "concat('20190', 1 + id % 3, '_rides.json') AS source_file")
    rows.repartition(3).write.partitionBy("source_file").json(landing)
    first = ingest_trip_files(spark, landing, out, max_files_per_trigger=1)
    assert sorted(r.trip_id for r in first.collect()) == list(range(90))
    # January again, in two parts and with fewer records.
    again = rows.where("source_file = '201901_rides.json' AND trip_id < 30").repartition(2)
    again.write.mode("append").partitionBy("source_file").json(landing)
    second = ingest_trip_files(spark, landing, out, max_files_per_trigger=1)
    assert sorted(r.trip_id for r in second.collect()) == [i for i in range(90) if i % 3 or i < 30]


def test_landed_files_are_read_once_unless_some_are_quarantined(spark, tmp_path):
    from pedalflow.streaming.trip_files import LANDED_RECORD, store_batch

    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def landed(*source_files):
        rows = [(i, i % 7, 5, None, 60, None, name) for i, name in enumerate(source_files)]
        df = spark.createDataFrame(rows, "trip_id long, ageRange long, idplug_station long, idunplug_station long, travel_time long, unplug_hourTime string, source_file string")
        df = df.select(*[F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in LANDED_RECORD])
        df = df.withColumns({"delivery": F.lit("d1"), "delivered_at": F.lit("2020-01-01 00:00:00").cast("timestamp")})
        return df.mapInArrow(counted, df.schema)

    out = str(tmp_path / "out")
    store_batch(landed("201901_rides.json", "201901_rides.json", "201902_rides.json"), 0, out)
    assert read.value == 3
    store_batch(landed("201903_rides.json", "backfill_2019.json"), 1, out)
    assert sorted((r.source_file, r.batch) for r in spark.read.parquet(f"{out}/trips").collect()) == [
        ("201901_rides.json", 0), ("201901_rides.json", 0), ("201902_rides.json", 0), ("201903_rides.json", 1)
    ]
    assert [(r.trip_id, r.source_file, r.batch) for r in spark.read.parquet(f"{out}/quarantine").collect()] == [(1, "backfill_2019.json", 1)]


def test_trip_file_stream_of_an_empty_delivery(spark, tmp_path):
    from pedalflow.streaming.trip_files import LANDED_RECORD, ingest_trip_files

    landing, out = tmp_path / "landing", str(tmp_path / "out")
    january = landing / "source_file=201901_rides.json"
    january.mkdir(parents=True)
    write_export(january, "delivery-1.json", [])
    assert ingest_trip_files(spark, str(landing), out).isEmpty()
    assert spark.read.schema(LANDED_RECORD).parquet(f"{out}/quarantine").isEmpty()


def test_newest_deliveries_are_found_without_shuffling_the_trips(spark):
    from pedalflow.streaming.trip_files import latest_delivery

    early, late = "2020-01-01 00:00:00", "2020-01-02 00:00:00"
    rows = [(1, "a", "x", late), (2, "a", "x", early), (3, "a", "y", early), (4, "b", "x", early), (5, "b", "y", early),
            (5, "b", "y", early), (6, None, "x", early), (7, "c", "x", early), (None, "c", "x", early)]
    df = spark.createDataFrame(rows, "trip_id long, source_file string, delivery string, delivered_at string")
    latest = latest_delivery(df.withColumn("delivered_at", F.col("delivered_at").cast("timestamp")))
    assert sorted((r.source_file, r.delivery, r.trip_id or 0) for r in latest.collect()) == [
        ("a", "x", 1), ("a", "x", 2), ("b", "y", 5), ("b", "y", 5), ("c", "x", 0), ("c", "x", 7)
    ]
    plan = latest._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
