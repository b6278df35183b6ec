"""Planning for stations: the stock they need at midnight, and a forecast of their departures.

Both reduce the trips to counts per station and hour in one grouped pass; a station that holds a large
share of all trips is reduced to its hours within each task. Days and hours are UTC.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.plans.trips import day_rows
from pedalflow.session import run_folder

HOUR = 3600
DAY_HOURS = 24
YEAR_START, FORECAST_START = 17897 * DAY_HOURS, 18231 * DAY_HOURS  # 1 January and 1 December 2019, in hours since 1970
FORECAST_HOURS = 31 * DAY_HOURS
FIT_DAYS = 28  # the last days of the training period, on which the model learns to weigh its estimates
RECENT_DAYS = 56
LEAST_LEVEL = 0.01  # trips a day of all stations, below which the season's level never falls
REGULARIZATION = 0.05  # in standard deviations of what is learnt; the estimates are alike, so free weights would swing
ESTIMATES = ("same_weekday", "station_share", "recent_share")


def _hour(offset_s: Column | int = 0) -> Column:
    """The hour since 1970 that lies ``offset_s`` seconds after a trip's departure time."""
    return F.floor((F.floor(F.unix_micros("unplug_hourTime") / F.lit(1_000_000)) + offset_s) / F.lit(HOUR))


def restocking_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day: the bikes and the free docks it needs at midnight to last through the day.

    Each is the largest running sum of its hours, of departures less arrivals or the reverse. The 24 hourly
    sums of a day are ordinary aggregates, so they are combined before the only shuffle."""
    ends = F.array(
        F.struct(F.col("idunplug_station").alias("station"), _hour().alias("hour"), F.lit(1).alias("leaves")),
        F.struct(F.col("idplug_station").alias("station"), _hour(F.col("travel_time")).alias("hour"), F.lit(-1).alias("leaves")),
    )
    ends = day_rows(spark, data_dir).select(F.inline(ends)).where("station IS NOT NULL AND hour IS NOT NULL")
    in_hour = [F.coalesce(F.sum(F.when(F.pmod("hour", F.lit(DAY_HOURS)) == h, F.col("leaves"))), F.lit(0)) for h in range(DAY_HOURS)]
    days = ends.groupBy("station", F.floor(F.col("hour") / DAY_HOURS).alias("day")).agg(
        F.count_if(F.col("leaves") > 0).alias("departures"), F.count_if(F.col("leaves") < 0).alias("arrivals"), F.array(*in_hour).alias("hours")
    )
    zero = F.lit(0).cast("bigint")
    peaks = F.aggregate(
        "hours", F.struct(zero.alias("now"), zero.alias("most"), zero.alias("least")),
        lambda s, n: F.struct((s["now"] + n).alias("now"), F.greatest(s["most"], s["now"] + n).alias("most"), F.least(s["least"], s["now"] + n).alias("least")),
    )
    return days.withColumn("peaks", peaks).select(
        "station", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "departures", "arrivals",
        F.col("peaks.most").alias("bikes_needed"), (-F.col("peaks.least")).alias("docks_needed"),
    )


def _cycle(day, part):
    """Yearly and half-yearly waves at ``day``; ``part`` is the module that has cos and sin."""
    angles = [day * (2 * math.pi * k / 365.25) for k in (1, 2)]
    return [wave(a) for a in angles for wave in (part.cos, part.sin)]


def _season(counts: DataFrame) -> Callable:
    """The level of demand over the year as a function of the day, fitted to all stations' daily totals.

    December lies between November and January in the cycle, so its level follows from both ends of the
    training period. The function takes a column or a numpy array, and the module with its cos and sin."""
    waves = [w.alias(f"w{i}") for i, w in enumerate(_cycle(F.col("day"), F))]
    totals = counts.groupBy("day").agg(F.sum("n").cast("double").alias("label")).select("label", *waves)
    days = VectorAssembler(inputCols=[f"w{i}" for i in range(len(waves))], outputCol="features").transform(totals)
    model = LinearRegression(regParam=0.01, solver="normal").fit(days)
    mean = float(model.intercept)
    return lambda day, part: mean + sum(float(c) * w for c, w in zip(model.coefficients, _cycle(day, part)))


def _estimates(counts: DataFrame, season: Callable, until_day: int) -> DataFrame:
    """Several estimates of the departures in an hour, for each station, weekday and hour of day.

    All are relative to the season's level, so that summer and winter days count alike. ``yearly`` is the
    rate of that hour of day over all days before ``until_day``. The others look at the weekday only, or
    spread the station's total, of all days or of the recent weeks, over the week as all stations'
    departures are spread, which is steadier for stations with few trips.
    """
    days = np.arange(YEAR_START // DAY_HOURS, until_day)
    level = np.maximum(season(days, np), LEAST_LEVEL)
    whole, lately = float(level.sum()), float(level[-RECENT_DAYS:].sum())
    on_weekday = F.get(F.array(*[F.lit(float(level[(days + 3) % 7 == w].sum())) for w in range(7)]), F.col("weekday").cast("int"))
    cell, recent = ["weekday", "hour_of_day"], F.col("day") >= until_day - RECENT_DAYS
    seen = counts.where(F.col("day") < until_day)
    sums = seen.groupBy("station", *cell).agg(F.sum("n").alias("n"), F.sum(F.when(recent, F.col("n")).otherwise(0)).alias("recent_n"))
    slots = seen.select("station").distinct().select("station", F.explode(F.sequence(F.lit(0), F.lit(7 * DAY_HOURS - 1))).alias("slot")).select(
        "station", F.floor(F.col("slot") / DAY_HOURS).alias("weekday"), (F.col("slot") % DAY_HOURS).cast("bigint").alias("hour_of_day")
    )
    dense = slots.join(sums, ["station", *cell], "left").na.fill(0, ["n", "recent_n"])
    by_hour, by_station = Window.partitionBy("station", "hour_of_day"), Window.partitionBy("station")
    everywhere = seen.groupBy(*cell).agg(F.sum("n").alias("all_n"))
    profile = everywhere.select(*cell, (F.col("all_n") / F.sum("all_n").over(Window.partitionBy())).alias("part"))
    part = F.coalesce("part", F.lit(0.0)) * whole / on_weekday
    return dense.join(profile, cell, "left").select(
        "station", *cell, (F.sum("n").over(by_hour) / whole).alias("yearly"), (F.col("n") / on_weekday).alias("same_weekday"),
        (F.sum("n").over(by_station) * part / whole).alias("station_share"),
        (F.sum("recent_n").over(by_station) * part / lately).alias("recent_share"),
    )


def _features(estimates: DataFrame) -> DataFrame:
    """By how much each estimate differs from the yearly one, as a vector."""
    differences = estimates.select("*", *[(F.col(c) - F.col("yearly")).alias(f"d_{c}") for c in ESTIMATES])
    return VectorAssembler(inputCols=[f"d_{c}" for c in ESTIMATES], outputCol="features").transform(differences)


def departure_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly departures of every station in December, forecast from the months before, beside the actual ones.

    The season's level comes from all stations together. A regression learns how far to follow the
    estimates for weekday, recent weeks and station size instead of the station's plain rate: it is fitted
    to the last four weeks of November, from what was known before them. Trips of the forecast period have
    no influence on the forecast."""
    hour, stored = _hour(), f"{run_folder(spark, 'departure_forecast')}/counts"
    hours = day_rows(spark, data_dir).where(F.col("idunplug_station").isNotNull() & hour.between(YEAR_START, FORECAST_START + FORECAST_HOURS - 1))
    hours.groupBy(F.col("idunplug_station").alias("station"), hour.alias("hour")).agg(F.count(F.lit(1)).alias("n")).write.parquet(stored)
    day = F.floor(F.col("hour") / DAY_HOURS)
    dated = {"day": day, "hour_of_day": F.pmod("hour", F.lit(DAY_HOURS)), "weekday": F.pmod(day + 3, F.lit(7))}
    counts = spark.read.parquet(stored).withColumns(dated)
    training, last_day = counts.where(F.col("hour") < FORECAST_START), FORECAST_START // DAY_HOURS
    if training.isEmpty():
        return spark.createDataFrame([], "station bigint, hour timestamp, actual bigint, predicted double")
    cell, season = ["station", "weekday", "hour_of_day"], _season(training)
    level = lambda d: F.greatest(season(d, F), F.lit(LEAST_LEVEL))

    known = _estimates(training, season, last_day - FIT_DAYS)
    fit_level = float(np.maximum(season(np.arange(last_day - FIT_DAYS, last_day), np), LEAST_LEVEL).mean()) * FIT_DAYS / 7
    lately = training.where(F.col("day") >= last_day - FIT_DAYS).groupBy(*cell).agg((F.sum("n") / fit_level).alias("rate"))
    lessons = _features(known).join(lately, cell, "left").select("features", (F.coalesce("rate", F.lit(0.0)) - F.col("yearly")).alias("label"))
    rates = _features(_estimates(training, season, last_day))
    spread = lessons.agg(F.stddev_pop("label")).first()[0]
    if spread:
        rates = LinearRegression(fitIntercept=False, regParam=REGULARIZATION * spread, solver="normal").fit(lessons).transform(rates)
    else:
        rates = rates.withColumn("prediction", F.lit(0.0))
    rates = rates.select(*cell, F.greatest(F.col("yearly") + F.col("prediction"), F.lit(0.0)).alias("rate"))

    ahead = F.sequence(F.lit(FORECAST_START).cast("bigint"), F.lit(FORECAST_START + FORECAST_HOURS - 1).cast("bigint"))
    rows = training.select("station").distinct().select("station", F.explode(ahead).alias("hour")).withColumns(dated)
    actual = counts.where(F.col("hour") >= FORECAST_START).select("station", "hour", F.col("n").alias("actual"))
    return rows.join(rates, cell).join(actual, ["station", "hour"], "left").select(
        "station", F.timestamp_seconds(F.col("hour") * HOUR).alias("hour"), F.coalesce("actual", F.lit(0)).alias("actual"),
        (F.col("rate") * level(F.col("day"))).alias("predicted"),
    )
