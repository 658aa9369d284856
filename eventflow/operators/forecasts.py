"""Forecasts of station metrics for the coming day, learned from past readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.time import MICROS, floor_to, instant, plus
from eventflow.schemas import METRICS

HOURS = 24
DAY = "1 day"
INFINITY = float("inf")
# The forecast is the median of comparable readings; four in five of them lie between the outer two.
QUANTILES = [0.1, 0.5, 0.9]


def finite_readings(readings: DataFrame, metrics=METRICS) -> DataFrame:
    """Readings of the valid metrics whose value is a finite number."""
    return readings.filter(F.col("metric").isin(*metrics) & (F.abs("value") < INFINITY))


def hour_of_day(ts: Column) -> Column:
    """UTC hour of an instant, 0 to 23."""
    return F.pmod(F.floor(F.unix_micros(ts) / MICROS["hour"]), F.lit(HOURS)).cast("int")


def station_forecasts(readings: DataFrame, as_of) -> DataFrame:
    """Expected value and 80% range of each station's metrics in the 24 hours from ``as_of``, a whole UTC hour.

    Only readings before ``as_of`` count. A forecast lies between the quantiles of all
    the station's readings and those of the same hour of the day. It leans towards the
    hour as far as hours differ by more than chance: a metric without a daily course has
    the same forecast all day. Returns sensor, metric, hour_start, forecast, low, high and
    mean, the plain mean of the station's past readings.
    """
    begin = instant(as_of)
    past = finite_readings(readings).filter(F.col("ts") < begin).withColumn("hour", hour_of_day(F.col("ts")))
    stats = past.groupingSets([["sensor", "metric", "hour"], ["sensor", "metric"]], "sensor", "metric", "hour").agg(
        F.count("*").alias("n"), F.avg("value").alias("mean"), F.coalesce(F.var_samp("value"), F.lit(0.0)).alias("variance"),
        F.percentile_approx("value", QUANTILES, 10_000).alias("q"))
    hourly, squares = F.col("hour").isNotNull(), (F.col("n") - 1) * F.col("variance")
    stations = stats.groupBy("sensor", "metric").agg(
        F.max(F.when(~hourly, F.struct("n", "mean", "q"))).alias("overall"),
        F.map_from_entries(F.collect_list(F.when(hourly, F.struct("hour", F.struct("n", "q"))))).alias("by_hour"),
        F.count("hour").alias("hours"), F.sum(F.when(hourly, F.col("n") * F.col("n"))).alias("n_squared"),
        F.sum(F.when(hourly, squares)).alias("within"), F.sum(F.when(~hourly, squares)).alias("total"))
    # Analysis of variance: how much readings of one hour vary, and how much the hours' true means do.
    n = F.col("overall.n")
    noise = F.try_divide(F.col("within"), n - F.col("hours"))
    course = F.greatest(F.lit(0.0), F.try_divide(F.col("total") - F.col("within") - (F.col("hours") - 1) * noise,
                                                 n - F.col("n_squared") / n))
    ahead = (stations.withColumn("noise", noise).withColumn("course", course)
             .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))))
             .withColumn("hour_start", F.timestamp_micros(F.unix_micros(begin) + F.col("step") * F.lit(MICROS["hour"])))
             .withColumn("same_hour", F.try_element_at("by_hour", hour_of_day(F.col("hour_start")))))
    signal = F.col("same_hour.n") * F.col("course")
    trust = F.try_divide(signal, signal + F.col("noise"))
    weighed = ahead.withColumn("trust", F.when((trust > 0) & (trust <= 1), trust).otherwise(0.0))

    def blended(i: int) -> Column:
        overall = F.col("overall.q")[i]
        return (1 - F.col("trust")) * overall + F.col("trust") * F.coalesce(F.col("same_hour.q")[i], overall)

    return weighed.select("sensor", "metric", "hour_start", blended(1).alias("forecast"), blended(0).alias("low"),
                          blended(2).alias("high"), F.col("overall.mean").alias("mean"))


def forecast_errors(readings: DataFrame, as_of) -> DataFrame:
    """How well forecasts made at ``as_of`` meet the readings of the day that follows, by metric.

    Returns metric, readings, error (mean absolute error), mean_error (that of always
    forecasting the station's past mean) and in_range (share of readings in the range).
    """
    begin = instant(as_of)
    later = finite_readings(readings).filter((F.col("ts") >= begin) & (F.col("ts") < plus(begin, DAY)))
    met = (later.withColumn("hour_start", floor_to(F.col("ts"), MICROS["hour"]))
           .join(station_forecasts(readings, as_of), ["sensor", "metric", "hour_start"]))
    return met.groupBy("metric").agg(
        F.count("*").alias("readings"), F.avg(F.abs(F.col("value") - F.col("forecast"))).alias("error"),
        F.avg(F.abs(F.col("value") - F.col("mean"))).alias("mean_error"),
        F.avg(F.col("value").between(F.col("low"), F.col("high")).cast("int")).alias("in_range"))
