"""Bike-share trip studies: cleaning profiles, frequencies, shares, durations and extremes.

Study rows are the records of monthly export files named ``2019MM_...``; the month comes from the
file name, never from the trip's own time, so a late record counts in its file's month.
Two cleaning profiles exist:

* ``nonneg`` (seasonal study): age band known and a duration that is present and not negative.
* ``day`` (age-band study): ``nonneg`` and a duration under one day.

Every query is one scan of the trip table with a partial aggregation before its only shuffle;
windows, extremes and domain filling run on the aggregate afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.functions.rounding import percent_2dp, ratio_2dp
from pedalflow.functions.seasons import season_of
from pedalflow.operators.summaries import (
    counts_over_domain,
    explode_domain,
    extremes,
    flag_extremes,
    ordered_positions,
    shares_over_domain,
)
from pedalflow.session import run_folder, shared_dir
from pedalflow.sources.sinks import write_parquet_tables
from pedalflow.sources.tables import read_table
from pedalflow.sources.trip_files import read_trip_table, split_by_month_file, write_trip_table

# Names of monthly export files: the year 2019, a month 01-12, then an underscore.
STUDY_FILE_PATTERN = r"^2019(0[1-9]|1[0-2])_"
STUDY_FILE_YEAR = "2019"
ONE_DAY_SECONDS = 86400
# Age-band codes the studies report on; 0 is an ordinary band.
AGE_BANDS = tuple(range(7))
STUDY_COLUMNS = ("trip_id", "month", "season", "ageRange", "idplug_station", "idunplug_station", "travel_time")


def _age() -> Column:
    return F.col("ageRange")


def _duration() -> Column:
    return F.col("travel_time")


def nonneg_condition() -> Column:
    """Profile nonneg: age band known and a duration that is present and not negative."""
    return _age().isNotNull() & (_duration() >= 0)


def day_condition() -> Column:
    """Profile day: nonneg and a duration under one day."""
    return nonneg_condition() & (_duration() < ONE_DAY_SECONDS)


def month_of_file(source_file: Column) -> Column:
    """The month of a monthly export file name, or null for any other name."""
    return F.when(source_file.rlike(STUDY_FILE_PATTERN), F.substring(source_file, 5, 2).cast("int"))


def tag_months(trips: DataFrame) -> DataFrame:
    """Add ``month`` from the file name and ``season`` from the month (null outside the study)."""
    return trips.withColumn("month", month_of_file(F.col("source_file"))).withColumn(
        "season", season_of(F.col("month"))
    )


def study_rows(trips: DataFrame) -> DataFrame:
    """Rows of monthly export files, tagged with month and season. The prefix test reaches the scan."""
    named = trips.filter(F.col("source_file").startswith(STUDY_FILE_YEAR))
    return tag_months(named).filter(F.col("month").isNotNull())


def load_study(spark: SparkSession, data_dir: str) -> DataFrame:
    return study_rows(read_table(spark, data_dir, "bike_trips"))


def nonneg_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_study(spark, data_dir).filter(nonneg_condition())


def day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_study(spark, data_dir).filter(day_condition())


def _mean(total: str, count: str) -> Column:
    return F.when(F.col(count) > 0, F.col(total).cast("double") / F.col(count).cast("double"))


def trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips kept by each cleaning profile, both from one pass."""
    agg = nonneg_rows(spark, data_dir).agg(
        F.count(F.lit(1)).alias("nonneg"), F.count_if(_duration() < ONE_DAY_SECONDS).alias("day")
    )
    return agg.selectExpr("stack(2, 'nonneg', nonneg, 'day', day) AS (profile, trips)")


def trips_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per age band under each profile; a band appears only where it has trips."""
    agg = nonneg_rows(spark, data_dir).groupBy("ageRange").agg(
        F.count(F.lit(1)).alias("nonneg"), F.count_if(_duration() < ONE_DAY_SECONDS).alias("day")
    )
    long = agg.selectExpr("ageRange", "stack(2, 'nonneg', nonneg, 'day', day) AS (profile, trips)")
    return long.filter(F.col("trips") > 0).select("profile", "ageRange", "trips")


def trips_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return nonneg_rows(spark, data_dir).groupBy("season").agg(F.count(F.lit(1)).alias("trips"))


def trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return nonneg_rows(spark, data_dir).groupBy("month").agg(F.count(F.lit(1)).alias("trips"))


def arrivals_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per arrival station (``idplug_station``); trips without one form a null group."""
    return day_rows(spark, data_dir).groupBy("idplug_station").agg(F.count(F.lit(1)).alias("trips"))


def departures_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per departure station (``idunplug_station``). One station holds a large share of
    all trips; the partial aggregation before the shuffle reduces it to one row per task."""
    return day_rows(spark, data_dir).groupBy("idunplug_station").agg(F.count(F.lit(1)).alias("trips"))


def departures_by_month_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return day_rows(spark, data_dir).groupBy("month", "idunplug_station").agg(F.count(F.lit(1)).alias("trips"))


def trip_share_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each band's percentage of all day-profile trips; bands 0-6 always present."""
    shares = shares_over_domain(day_rows(spark, data_dir), "ageRange", AGE_BANDS)
    return shares.select("ageRange", "trips", "trip_pct")


def trip_share_by_season_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each band's percentage of its season's nonneg trips; seven rows per season with trips."""
    shares = shares_over_domain(nonneg_rows(spark, data_dir), "ageRange", AGE_BANDS, groups=["season"])
    return shares.select("season", "ageRange", "trips", "trip_pct")


def mean_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    agg = day_rows(spark, data_dir).agg(F.count(F.lit(1)).alias("trips"), F.sum(_duration()).alias("total"))
    return agg.select("trips", _mean("total", "trips").alias("mean_seconds"))


def _season_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return nonneg_rows(spark, data_dir).groupBy("season").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(_duration()).alias("total_seconds")
    )


def mean_duration_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    agg = _season_durations(spark, data_dir)
    return agg.select("season", "trips", "total_seconds", _mean("total_seconds", "trips").alias("mean_seconds"))


def mean_minutes_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minutes per season, rounded half up to 2 places from the exact integer sum."""
    agg = _season_durations(spark, data_dir)
    return agg.select("season", ratio_2dp("total_seconds", "60 * trips").alias("mean_minutes"))


def mean_duration_by_season_age(spark: SparkSession, data_dir: str) -> DataFrame:
    agg = nonneg_rows(spark, data_dir).groupBy("season", "ageRange").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(_duration()).alias("total_seconds")
    )
    return agg.select(
        "season", "ageRange", "trips", "total_seconds", _mean("total_seconds", "trips").alias("mean_seconds")
    )


def _band_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return day_rows(spark, data_dir).groupBy("ageRange").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(_duration()).alias("total_seconds"),
        F.max(_duration()).alias("max_seconds"),
    )


def mean_duration_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    agg = _band_durations(spark, data_dir)
    return agg.select("ageRange", "trips", _mean("total_seconds", "trips").alias("mean_seconds"))


def max_duration_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return _band_durations(spark, data_dir).select("ageRange", "max_seconds")


def total_duration_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return _band_durations(spark, data_dir).select("ageRange", "total_seconds")


def _duration_shares(totals: DataFrame) -> DataFrame:
    """From per-band totals over bands 0-6: each band's unrounded share of their sum."""
    whole = F.col("_t")
    return totals.withColumn(
        "duration_pct",
        F.when(whole > 0, F.col("total_seconds").cast("double") * 100 / whole.cast("double")),
    ).drop("_t")


def duration_share_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each band's percentage of the riding time of bands 0-6, not rounded."""
    agg = counts_over_domain(day_rows(spark, data_dir), "ageRange", AGE_BANDS, measure=_duration())
    agg = agg.withColumn("_t", sum((F.col(f"_v{b}") for b in AGE_BANDS[1:]), F.col(f"_v{AGE_BANDS[0]}")))
    long = explode_domain(agg.drop("total"), "ageRange", AGE_BANDS, "total_seconds")
    return _duration_shares(long).select("ageRange", "total_seconds", "duration_pct")


def longest_trip_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """The band of the single longest trip (smallest band on a tie) and its duration."""
    best = day_rows(spark, data_dir).agg(F.max(F.struct(_duration().alias("d"), (-_age()).alias("b"))).alias("m"))
    return best.filter(F.col("m").isNotNull()).select(
        (-F.col("m.b")).alias("ageRange"), F.col("m.d").alias("max_seconds")
    )


def mean_duration_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    means = mean_duration_by_age(spark, data_dir)
    return extremes(means, "ageRange", "mean_seconds", labels=("highest", "lowest")).select(
        "extreme", "ageRange", "mean_seconds"
    )


def _station_extremes(spark: SparkSession, data_dir: str, station: str) -> DataFrame:
    counts = day_rows(spark, data_dir).filter(F.col(station).isNotNull()).groupBy(station).agg(
        F.count(F.lit(1)).alias("trips")
    )
    return extremes(counts, station, "trips", key_alias="station").select("extreme", "station", "trips")


def arrival_station_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _station_extremes(spark, data_dir, "idplug_station")


def departure_station_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _station_extremes(spark, data_dir, "idunplug_station")


def month_band_counts(study: DataFrame) -> DataFrame:
    """The study reduced to one row per (month, band): nonneg and day counts and durations.

    Every frequency report by season, month or band is a re-aggregation of this small table, so
    several reports cost a single pass over the trips.
    """
    kept = study.filter(nonneg_condition())
    return kept.groupBy("month", "season", "ageRange").agg(
        F.count(F.lit(1)).alias("nonneg_trips"),
        F.count_if(_duration() < ONE_DAY_SECONDS).alias("day_trips"),
        F.sum(_duration()).alias("nonneg_seconds"),
    )


def report_frequencies(study: DataFrame) -> DataFrame:
    """The four frequency reports (profile, dimension, value, num_key, trips) from one pass.

    Each kept trip is expanded into its (dimension, key) pairs inside the scan stage and a single
    grouped aggregation counts them under both profiles, so the four reports share one scan and
    one exchange of partial rows. ``num_key`` orders numeric keys numerically; it is null for
    seasons, which sort by name.
    """
    def key(dimension: str, value: Column, num_key: Column) -> Column:
        return F.struct(
            F.lit(dimension).alias("dimension"), value.cast("string").alias("value"), num_key.cast("bigint").alias("num_key")
        )

    keys = F.explode(
        F.array(
            key("season", F.col("season"), F.lit(None)),
            key("month", F.col("month"), F.col("month")),
            key("ageRange", _age(), _age()),
        )
    )
    rows = study.filter(nonneg_condition()).select(keys.alias("k"), _duration().alias("travel_time"))
    agg = rows.groupBy(F.col("k.dimension").alias("dimension"), F.col("k.value").alias("value"), F.col("k.num_key").alias("num_key")).agg(
        F.count(F.lit(1)).alias("nonneg"), F.count_if(_duration() < ONE_DAY_SECONDS).alias("day")
    )
    long = agg.selectExpr("dimension", "value", "num_key", "stack(2, 'nonneg', nonneg, 'day', day) AS (profile, trips)")
    wanted = (F.col("profile") == "nonneg") | (F.col("dimension") == "ageRange")
    return long.filter(wanted & (F.col("trips") > 0)).select("profile", "dimension", "value", "num_key", "trips")


def usage_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most and least used season, month and band (nonneg) and band (day), with counts."""
    freq = report_frequencies(load_study(spark, data_dir))
    tie = F.struct(F.col("num_key"), F.col("value"))
    ext = extremes(freq, "value", "trips", groups=["profile", "dimension"], tie_key=tie)
    return ext.select("profile", "dimension", "extreme", "value", "trips")


def ordered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips by season and month (nonneg) and by band (day), numbered in key order."""
    freq = report_frequencies(load_study(spark, data_dir))
    wanted = ((F.col("profile") == "nonneg") & (F.col("dimension") != "ageRange")) | (
        (F.col("profile") == "day") & (F.col("dimension") == "ageRange")
    )
    series = freq.filter(wanted).withColumnRenamed("dimension", "series")
    numbered = ordered_positions(series, "series", [F.col("num_key"), F.col("value")])
    return numbered.select("series", F.col("position").cast("int"), F.col("value").alias("label"), "trips")


def slice_trips(
    spark: SparkSession, data_dir: str, season: str | None = "summer", ageRange: int | None = 4
) -> DataFrame:
    """The nonneg trips of one season, one band or both; ``None`` leaves a dimension open."""
    rows = nonneg_rows(spark, data_dir)
    if season is not None:
        rows = rows.filter(F.col("season") == F.lit(season))
    if ageRange is not None:
        rows = rows.filter(_age() == F.lit(ageRange))
    return rows.select(*STUDY_COLUMNS)


# Cleaning rules in the order they are checked; each record gets the first that applies.
CLEANING_REASONS = ("no_month_file", "null_age", "null_duration", "negative_duration", "day_or_longer", "kept")


def trip_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records each cleaning rule removes, and how many survive, from one pass."""
    trips = tag_months(read_table(spark, data_dir, "bike_trips"))
    reason = (
        F.when(F.col("month").isNull(), "no_month_file")
        .when(_age().isNull(), "null_age")
        .when(_duration().isNull(), "null_duration")
        .when(_duration() < 0, "negative_duration")
        .when(_duration() >= ONE_DAY_SECONDS, "day_or_longer")
        .otherwise("kept")
    )
    tagged = trips.select(reason.alias("reason"))
    agg = tagged.agg(*[F.count_if(F.col("reason") == r).alias(r) for r in CLEANING_REASONS])
    stack = ", ".join(f"'{r}', {r}" for r in CLEANING_REASONS)
    return agg.selectExpr(f"stack({len(CLEANING_REASONS)}, {stack}) AS (reason, rows)")


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def trip_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the four frequency reports, each row flagged most or least used, as one table each in
    ``out_dir`` (``nonneg_season``, ``nonneg_month``, ``nonneg_ageRange``, ``day_ageRange``), and
    return them read back from storage.

    A rerun overwrites the stored reports. Ties go to the smallest key.
    """
    out_dir = out_dir or run_folder(spark, "trip_reports")
    freq = report_frequencies(load_study(spark, data_dir))
    flagged = flag_extremes(freq, "trips", [F.col("num_key"), F.col("value")], groups=["profile", "dimension"])
    # The flagged reports are a few hundred rows: checkpoint them once, so that the four table
    # writes read the stored rows instead of each scanning the trips again.
    shared_dir(spark)
    reports = flagged.select("profile", "dimension", "value", "trips", "is_most", "is_least").checkpoint(eager=True)
    names = [("nonneg", "season"), ("nonneg", "month"), ("nonneg", "ageRange"), ("day", "ageRange")]
    tables = {
        f"{out_dir}/{profile}_{dimension}": reports.filter((F.col("profile") == profile) & (F.col("dimension") == dimension))
        for profile, dimension in names
    }
    write_parquet_tables(tables)
    stored = None
    for path in tables:
        table = spark.read.parquet(path)
        stored = table if stored is None else stored.unionByName(table)
    return stored.select("profile", "dimension", "value", "trips", "is_most", "is_least")


def seasonal_study(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The seasonal study under the nonneg profile, from a single pass over the trips.

    The pass reduces the trips to one row per (month, band); that table is stored in ``out_dir``
    and every report is derived from the stored copy: trips by band, season and month with their
    most and least used key, each band's share of each season, and the per-season result returned.
    """
    out_dir = out_dir or run_folder(spark, "seasonal_study")
    _write(month_band_counts(load_study(spark, data_dir)), f"{out_dir}/month_band_counts")
    base = spark.read.parquet(f"{out_dir}/month_band_counts")

    def frequency(key: str, domain=None) -> DataFrame:
        agg = base.groupBy(key).agg(F.sum("nonneg_trips").cast("bigint").alias("trips"))
        if domain is not None:
            agg = counts_over_domain(base, key, domain, measure=F.col("nonneg_trips"))
            agg = explode_domain(agg.drop("total"), key, domain, "trips")
        return flag_extremes(agg, "trips", [F.col(key)])

    per_season = counts_over_domain(base, "ageRange", AGE_BANDS, groups=["season"], measure=F.col("nonneg_trips"))
    shares = explode_domain(per_season, "ageRange", AGE_BANDS, "trips", groups=["season"])
    shares = shares.withColumn("trip_pct", percent_2dp("trips", "total")).select("season", "ageRange", "trips", "trip_pct")
    seasons = base.groupBy("season").agg(
        F.sum("nonneg_trips").cast("bigint").alias("trips"), F.sum("nonneg_seconds").cast("bigint").alias("total")
    )
    seasons = seasons.select(
        "season",
        "trips",
        _mean("total", "trips").alias("mean_seconds"),
        ratio_2dp("total", "60 * trips").alias("mean_minutes"),
    )
    write_parquet_tables(
        {
            f"{out_dir}/trips_by_age": frequency("ageRange", AGE_BANDS),
            f"{out_dir}/trips_by_season": frequency("season"),
            f"{out_dir}/trips_by_month": frequency("month"),
            f"{out_dir}/trip_share_by_season_age": shares,
            f"{out_dir}/seasons": flag_extremes(seasons, "trips", [F.col("season")]),
        }
    )
    return spark.read.parquet(f"{out_dir}/seasons").select(
        "season", "trips", "mean_seconds", "mean_minutes", "is_most", "is_least"
    )


def age_station_counts(day: DataFrame) -> DataFrame:
    """One grouped pass for the age study: per band and per arrival and departure station,
    the trips, total and longest duration, as rows (dimension, key, trips, total, longest)."""
    entries = F.explode(
        F.array(
            F.struct(F.lit("ageRange").alias("dimension"), _age().alias("key")),
            F.struct(F.lit("arrival").alias("dimension"), F.col("idplug_station").alias("key")),
            F.struct(F.lit("departure").alias("dimension"), F.col("idunplug_station").alias("key")),
        )
    )
    rows = day.select(entries.alias("e"), _duration())
    return rows.groupBy(F.col("e.dimension").alias("dimension"), F.col("e.key").alias("key")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(_duration()).alias("total_seconds"),
        F.max(_duration()).alias("max_seconds"),
    )


def age_study(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The annual age-band study under the day profile, from a single grouped pass.

    Stored in ``out_dir``: the band table returned here (trips, share, mean, longest and total
    duration, share of riding time), the overall mean, the band of the longest trip, the bands
    with the highest and lowest mean, and the busiest and quietest arrival and departure stations.
    """
    out_dir = out_dir or run_folder(spark, "age_study")
    _write(age_station_counts(day_rows(spark, data_dir)), f"{out_dir}/band_station_counts")
    base = spark.read.parquet(f"{out_dir}/band_station_counts")
    bands = base.filter(F.col("dimension") == "ageRange").withColumnRenamed("key", "ageRange")

    overall = bands.agg(F.sum("trips").cast("bigint").alias("trips"), F.sum("total_seconds").cast("bigint").alias("total"))
    overall = overall.select("trips", _mean("total", "trips").alias("mean_seconds"))

    longest = bands.agg(F.max(F.struct(F.col("max_seconds").alias("d"), (-F.col("ageRange")).alias("b"))).alias("m"))
    longest = longest.filter(F.col("m").isNotNull()).select((-F.col("m.b")).alias("ageRange"), F.col("m.d").alias("max_seconds"))

    means = bands.select("ageRange", _mean("total_seconds", "trips").alias("mean_seconds"))
    reports = {
        f"{out_dir}/mean_duration": overall,
        f"{out_dir}/longest_trip_age": longest,
        f"{out_dir}/mean_duration_extremes": extremes(means, "ageRange", "mean_seconds", labels=("highest", "lowest")),
    }

    for name, dimension in (("arrival_station_extremes", "arrival"), ("departure_station_extremes", "departure")):
        stations = base.filter((F.col("dimension") == dimension) & F.col("key").isNotNull())
        reports[f"{out_dir}/{name}"] = extremes(stations, "key", "trips", key_alias="station").select("extreme", "station", "trips")

    measures = {"trips": "trips", "total_seconds": "total_seconds", "max_seconds": "max_seconds"}
    wide = bands.groupBy().agg(
        F.sum("trips").cast("bigint").alias("_all"),
        *[
            F.max(F.when(F.col("ageRange") == b, F.struct(*[F.col(c).alias(c) for c in measures]))).alias(f"_b{b}")
            for b in AGE_BANDS
        ],
    )
    rows = wide.select(
        "_all",
        F.explode(F.array(*[F.struct(F.lit(b).cast("bigint").alias("ageRange"), F.col(f"_b{b}").alias("m")) for b in AGE_BANDS])).alias("e"),
    )
    table = rows.select(
        F.col("e.ageRange").alias("ageRange"),
        F.coalesce(F.col("e.m.trips"), F.lit(0)).cast("bigint").alias("trips"),
        "_all",
        F.col("e.m.total_seconds").alias("_total"),
        F.col("e.m.max_seconds").alias("max_seconds"),
    )
    seven = F.sum(F.coalesce(F.col("_total"), F.lit(0))).over(Window.partitionBy())
    table = table.withColumn("total_seconds", F.coalesce(F.col("_total"), F.lit(0)).cast("bigint")).withColumn("_t", seven)
    table = table.select(
        "ageRange",
        "trips",
        percent_2dp("trips", "_all").alias("trip_pct"),
        _mean("_total", "trips").alias("mean_seconds"),
        "max_seconds",
        "total_seconds",
        "_t",
    )
    reports[f"{out_dir}/age_bands"] = _duration_shares(table)
    write_parquet_tables(reports)
    return spark.read.parquet(f"{out_dir}/age_bands").select(
        "ageRange", "trips", "trip_pct", "mean_seconds", "max_seconds", "total_seconds", "duration_pct"
    )


def ingest_monthly_trips(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tag every record with its file's month and season, keep the study columns and store the
    trip table partitioned by month; records of other files go whole to a quarantine table.

    Returns the stored trip table read back."""
    out_dir = out_dir or run_folder(spark, "ingest_monthly_trips")
    good, bad = split_by_month_file(read_table(spark, data_dir, "bike_trips"), tag_months)
    write_trip_table(good, bad, out_dir)
    return read_trip_table(spark, out_dir)


def station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per (departure, arrival) station pair under the day profile, with their mean
    duration; a trip that returns to its departure station is a round trip. Missing stations form
    their own groups."""
    agg = day_rows(spark, data_dir).groupBy("idunplug_station", "idplug_station").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(_duration()).alias("total_seconds")
    )
    return agg.select(
        "idunplug_station",
        "idplug_station",
        (F.col("idunplug_station") == F.col("idplug_station")).alias("round_trip"),
        "trips",
        _mean("total_seconds", "trips").alias("mean_seconds"),
    )


def hourly_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per season and hour of day (UTC) of the departure under the nonneg profile: the
    daily usage curve of each season. Records without a departure hour are left out."""
    seconds = F.unix_seconds(F.col("unplug_hourTime"))
    hour = F.floor(F.pmod(seconds, F.lit(86400)) / 3600).cast("int")
    rows = nonneg_rows(spark, data_dir).filter(F.col("unplug_hourTime").isNotNull())
    return rows.groupBy("season", hour.alias("hour")).agg(F.count(F.lit(1)).alias("trips"))


def trips_per_rider_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many riders' days had 1, 2, 3, ... study trips (nonneg profile), from the opaque
    rider-day token; records without a token are left out. ``rider_days`` adds up to the number of
    distinct tokens and ``rider_days * trips_in_day`` to the trips."""
    per_day = nonneg_rows(spark, data_dir).filter(F.col("user_day_code").isNotNull()).groupBy("user_day_code").agg(
        F.count(F.lit(1)).alias("trips_in_day")
    )
    return per_day.groupBy("trips_in_day").agg(F.count(F.lit(1)).alias("rider_days"))


def station_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file month and station under the day profile: departures, arrivals and their difference,
    showing where bikes pile up (negative) or run short (positive). Each trip is expanded into its
    departure and its arrival in the scan stage, so one grouped pass counts both; trips without a
    station on one side count only on the other."""
    sides = F.explode(
        F.array(
            F.struct(F.col("idunplug_station").alias("station"), F.lit(1).alias("out"), F.lit(0).alias("in")),
            F.struct(F.col("idplug_station").alias("station"), F.lit(0).alias("out"), F.lit(1).alias("in")),
        )
    )
    rows = day_rows(spark, data_dir).select("month", sides.alias("s")).filter(F.col("s.station").isNotNull())
    agg = rows.groupBy("month", F.col("s.station").alias("station")).agg(
        F.sum("s.out").cast("bigint").alias("departures"), F.sum("s.in").cast("bigint").alias("arrivals")
    )
    return agg.select("month", "station", "departures", "arrivals", (F.col("departures") - F.col("arrivals")).alias("net_departures"))
