"""Weather-station readings: reshaping, validation, normalisation, routing and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.time import MICROS, floor_to, instant, to_micros
from eventflow.operators.sequence import with_neighbor, with_running_totals
from eventflow.schemas import MEASURE_GROUPS, METRICS

TOPIC_PREFIX = "sensor_"


def unpivot_snapshots(snapshots: DataFrame, metrics=METRICS) -> DataFrame:
    """One (sensor, ts, metric, value) row per non-NULL metric of each wide snapshot."""
    long = snapshots.unpivot(["sensor", "ts"], list(metrics), "metric", "value")
    return long.filter(F.col("value").isNotNull())


def normalize_value(value: Column, floor: float | None = 0.0, digits: int = 2, circular: bool = False) -> Column:
    """Clamp at ``floor`` (or wrap into [0, 360) for circular metrics) and round half
    away from zero on the value's shortest decimal form. NULL stays NULL."""
    if circular:
        shaped = F.pmod(value, F.lit(360.0))
    elif floor is not None:
        shaped = F.greatest(value, F.lit(float(floor)))
    else:
        shaped = value
    return F.when(value.isNotNull(), F.round(shaped, digits))


def normalize_readings(readings: DataFrame, floor: float | None = 0.0, digits: int = 2,
                       circular=()) -> DataFrame:
    """Readings with normalised values; metrics named in ``circular`` wrap modulo 360."""
    value = F.col("value")
    expr = normalize_value(value, floor, digits)
    if circular:
        expr = F.when(F.col("metric").isin(*circular), normalize_value(value, floor, digits, True)).otherwise(expr)
    return readings.withColumn("value", expr)


def reading_errors(readings: DataFrame, metrics=METRICS) -> DataFrame:
    """Readings with an ``error`` column: 'unknown_metric' when the metric is not one of
    the valid names (exact text), else NULL."""
    return readings.withColumn("error", F.when(~F.coalesce(F.col("metric").isin(*metrics), F.lit(False)),
                                               F.lit("unknown_metric")))


def route_readings(readings: DataFrame, metrics=METRICS, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Valid readings, normalised, with the destination topic named after the metric."""
    valid = reading_errors(readings, metrics).filter(F.col("error").isNull()).drop("error")
    return normalize_readings(valid).withColumn("topic", F.concat(F.lit(prefix), F.col("metric")))


def reading_messages(routed: DataFrame) -> DataFrame:
    """Routed readings as JSON messages keyed by station, each with its topic."""
    return routed.select(F.col("sensor").alias("key"),
                         F.to_json(F.struct("sensor", "metric", "value", "ts")).alias("value"), "topic")


def quarantined_readings(readings: DataFrame, metrics=METRICS) -> DataFrame:
    """Readings rejected by validation, with the reason."""
    return reading_errors(readings, metrics).filter(F.col("error").isNotNull())


def current_values(readings: DataFrame) -> DataFrame:
    """Current value per (sensor, metric): latest ts, then greatest value; NULL values ignored."""
    pick = F.max_by(F.struct("value", "ts"), F.struct("ts", "value"))
    return (readings.filter(F.col("value").isNotNull()).groupBy("sensor", "metric")
            .agg(pick.alias("c")).select("sensor", "metric", "c.value", "c.ts"))


def measure_groups(readings: DataFrame, group: str = "air") -> DataFrame:
    """Latest wide record of a measure group per station, from each metric's current value."""
    columns = MEASURE_GROUPS[group]
    sources = [src for _, src in columns]
    cur = current_values(readings.filter(F.col("metric").isin(*sources)))
    return cur.groupBy("sensor").agg(*[F.max(F.when(F.col("metric") == src, F.col("value"))).alias(out)
                                       for out, src in columns])


def _valid_values(readings: DataFrame, metrics=METRICS) -> DataFrame:
    return readings.filter(F.col("metric").isin(*metrics) & F.col("value").isNotNull())


def hourly_stats(readings: DataFrame) -> DataFrame:
    """Hourly (UTC) count, min, max and mean per station and metric, values as stored."""
    return (_valid_values(readings)
            .groupBy("sensor", "metric", floor_to(F.col("ts"), MICROS["hour"]).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"), F.avg("value").alias("avg_value")))


def value_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """5th, 50th and 95th percentile per station and metric from mergeable sketches."""
    q = F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy)
    return (_valid_values(readings).groupBy("sensor", "metric")
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("sensor", "metric", "readings", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p95")))


def stale_stations(readings: DataFrame, as_of, threshold="1 hour") -> DataFrame:
    """Stations whose last message up to ``as_of`` is older than ``threshold``."""
    cutoff = instant(as_of)
    last = readings.filter(F.col("ts") <= cutoff).groupBy("sensor").agg(F.max("ts").alias("last_seen"))
    silent = (F.unix_micros(cutoff) - F.unix_micros(F.col("last_seen"))) / F.lit(1_000_000.0)
    return (last.filter(F.unix_micros(F.col("last_seen")) < F.unix_micros(cutoff) - F.lit(to_micros(threshold)))
            .select("sensor", "last_seen", silent.alias("silent_seconds")))


def reading_gaps(readings: DataFrame, threshold="5 minutes") -> DataFrame:
    """Gaps longer than ``threshold`` between consecutive readings of a station's metric.

    The previous reading comes from the time-bucketed sequence helper, so a very
    busy station is split by time instead of landing in one task.
    """
    seq = with_neighbor(readings.select("sensor", "metric", "ts"), ["sensor", "metric"], ["ts"], ["ts"],
                        direction="prev", prefix="prev_")
    gap = (F.unix_micros(F.col("ts")) - F.unix_micros(F.col("prev_ts"))) / F.lit(1_000_000.0)
    return (seq.filter(F.col("prev_ts").isNotNull()
                       & (F.unix_micros(F.col("ts")) - F.unix_micros(F.col("prev_ts")) > F.lit(to_micros(threshold))))
            .select("sensor", "metric", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"),
                    gap.alias("gap_seconds")))


def quality_report(readings: DataFrame, metrics=METRICS) -> DataFrame:
    """Per station, readings that validation or normalisation would reject or change."""
    valid = F.coalesce(F.col("metric").isin(*metrics), F.lit(False))
    v = F.col("value")
    return readings.groupBy("sensor").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(~valid).alias("unknown_metric"),
        F.count_if(v.isNull()).alias("null_value"),
        F.count_if(valid & (v < 0)).alias("negative"),
        F.count_if((F.col("metric") == "wind_direction") & (v >= 360)).alias("wind_out_of_range"),
        F.count_if(valid & (F.round(v, 2) != v)).alias("extra_decimals"))


def station_time_series(readings: DataFrame, step="15 minutes", max_age="1 hour", metrics=METRICS) -> DataFrame:
    """A regular wide series: sensor, tick and one column per metric.

    At each multiple of ``step``, a metric has the value of the station's latest reading
    less than ``max_age`` old (the greatest one of that time), else NULL. Ticks at which
    no metric has a value are left out. Readings are first reduced to the latest between
    two ticks, so each adds at most ``max_age / step`` rows, however often a station sends.
    """
    step_us, age_us = to_micros(step), to_micros(max_age)
    micros = F.unix_micros("ts")
    latest = (readings.filter(F.col("metric").isin(*metrics) & F.col("value").isNotNull() & F.col("ts").isNotNull())
              .groupBy("sensor", "metric", F.ceil(micros / F.lit(step_us)).alias("first"))
              .agg(F.max(F.struct("ts", "value")).alias("r")))
    last = F.floor((F.unix_micros("r.ts") + F.lit(age_us - 1)) / F.lit(step_us))
    at_ticks = latest.filter(last >= F.col("first")).withColumn("n", F.explode(F.sequence("first", last)))

    def value(metric: str) -> Column:
        return F.max(F.when(F.col("metric") == metric, F.col("r")))["value"].alias(metric)

    return (at_ticks.groupBy("sensor", "n").agg(*[value(m) for m in metrics])
            .select("sensor", F.timestamp_micros(F.col("n") * F.lit(step_us)).alias("tick"), *metrics))


def dangerous_periods(readings: DataFrame, levels: dict[str, tuple[float, float]]) -> DataFrame:
    """Periods in which a metric is dangerous: from a reading of at least its start value to the next of at most its stop value.

    ``levels`` maps each watched metric to (start, stop), with stop below start, so that
    readings around one value do not begin and end periods in turn. Of readings of one
    time the greatest counts. Returns sensor, metric, started_at, ended_at (NULL while the
    period is open) and peak, its greatest value.
    """
    start = F.create_map(*[F.lit(x) for metric, (begin, _) in levels.items() for x in (metric, float(begin))])[F.col("metric")]
    stop = F.create_map(*[F.lit(x) for metric, (_, end) in levels.items() for x in (metric, float(end))])[F.col("metric")]
    watched = readings.filter(F.col("metric").isin(*levels) & F.col("value").isNotNull() & ~F.isnan("value"))
    decisive = (watched.groupBy("sensor", "metric", "ts").agg(F.max("value").alias("value"))
                .filter((F.col("value") >= start) | (F.col("value") <= stop)).withColumn("high", F.col("value") >= start))
    # All high readings after one low reading, and the next low one, make up a period.
    marked = with_running_totals(decisive, ["sensor", "metric"], ["ts"], sums={}, maxes={"calm_at": F.when(~F.col("high"), F.col("ts"))})
    return (marked.groupBy("sensor", "metric", "calm_at")
            .agg(F.min(F.when(F.col("high"), F.col("ts"))).alias("started_at"), F.max(F.when(~F.col("high"), F.col("ts"))).alias("ended_at"),
                 F.max(F.when(F.col("high"), F.col("value"))).alias("peak"))
            .filter(F.col("started_at").isNotNull()).drop("calm_at"))


def danger_messages(periods: DataFrame) -> DataFrame:
    """One ``(key, value)`` message when each period begins and one when it ends, keyed by station."""
    begins = F.struct(F.lit("begins").alias("change"), F.col("started_at").alias("at"))
    ends = F.when(F.col("ended_at").isNotNull(), F.struct(F.lit("ends").alias("change"), F.col("ended_at").alias("at")))
    changes = periods.select("sensor", "metric", "peak", F.inline(F.array_compact(F.array(begins, ends))))
    # The peak is known only once the period is over.
    peak = F.when(F.col("change") == "ends", F.col("peak")).alias("peak")
    return changes.select(F.col("sensor").alias("key"), F.to_json(F.struct("sensor", "metric", "change", "at", peak)).alias("value"))
