"""Data-quality reports over the raw topic and the landed event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.time import ISO_INSTANT, MICROS, floor_to, to_micros, utc_date
from eventflow.operators.validate import parse_events, validation_outcomes


def validation_error_summary(raw: DataFrame) -> DataFrame:
    """Records per arrival day (UTC) and validation outcome, with each outcome's share of the day."""
    decoded = validation_outcomes(raw, keep=("kafka_ts",))
    counts = decoded.groupBy(utc_date(F.col("kafka_ts")).alias("day"), "error").agg(
        F.count(F.lit(1)).alias("records"))
    # One row per day and outcome: a small table, so the per-day total is a window over it.
    return counts.withColumn("share", F.col("records") / F.sum("records").over(Window.partitionBy("day")))


def event_log_quality_report(envelopes: DataFrame) -> DataFrame:
    """Per stored event type: rows, distinct events and placeholder or malformed fields."""
    return envelopes.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("event_id").alias("distinct_events"),
        F.count_if(F.col("user_id") == 0).alias("missing_user"),
        F.count_if(F.col("tracking_id") == "").alias("missing_tracking"),
        F.count_if(~F.coalesce(F.col("timestamp").rlike(ISO_INSTANT), F.lit(False))).alias("bad_timestamp"),
        F.count_if(F.col("event_data") == "{}").alias("empty_data"))


def duplicate_events(raw: DataFrame) -> DataFrame:
    """Event ids delivered in two or more valid records, with distinct offsets and arrival span."""
    valid = parse_events(raw, keep=("partition", "offset", "kafka_ts"))
    return (valid.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("partition", "offset").alias("offsets"),
        F.min("kafka_ts").alias("first_kafka_ts"),
        F.max("kafka_ts").alias("last_kafka_ts"))
        .filter(F.col("records") >= 2))


def late_events(raw: DataFrame, grace="10 minutes", bucket_us: int = MICROS["minute"]) -> DataFrame:
    """Valid records whose event time is more than ``grace`` behind the high-water mark.

    The mark of a record is the greatest event time among valid records that
    arrived strictly earlier (by kafka_ts, across partitions). Arrival time is
    bucketed by minute: a running maximum inside each bucket plus the maxima of all
    earlier buckets (one row per bucket, so a small table) give the exact mark
    without a single global sort.
    """
    valid = (parse_events(raw, keep=("partition", "offset", "kafka_ts"))
             .select("partition", "offset", "event_id", "ts", "kafka_ts")
             .withColumn("_bk", F.floor(F.unix_micros(F.col("kafka_ts")) / F.lit(bucket_us))))
    arrival = F.unix_micros(F.col("kafka_ts"))
    earlier = (Window.partitionBy("_bk").orderBy(arrival)
               .rangeBetween(Window.unboundedPreceding, -1))
    staged = valid.withColumn("_in", F.max("ts").over(earlier))
    per_bucket = valid.groupBy("_bk").agg(F.max("ts").alias("_bmax"))
    before = Window.orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select("_bk", F.max("_bmax").over(before).alias("_prev"))
    marked = staged.join(per_bucket, "_bk", "left").withColumn("_mark", F.greatest("_in", "_prev"))
    late = marked.filter(F.col("_mark").isNotNull()
                         & (F.unix_micros(F.col("ts")) < F.unix_micros(F.col("_mark")) - F.lit(to_micros(grace))))
    return late.select("partition", "offset", "event_id", "ts", "kafka_ts",
                       ((F.unix_micros(F.col("_mark")) - F.unix_micros(F.col("ts"))) / F.lit(1_000_000.0))
                       .alias("behind_seconds"))


def tap_lines(raw: DataFrame) -> DataFrame:
    """Every raw record as one log line; NULL key or value prints as null."""
    line = F.concat(F.lit("Received event - key: "), F.coalesce(F.col("key"), F.lit("null")),
                    F.lit(", value: "), F.coalesce(F.col("value"), F.lit("null")))
    return raw.select(line.alias("line"))


def delivery_latency_report(raw: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per UTC hour of arrival: records, delay from event time in seconds and busiest second.

    Re-read copies of a record count once, retries of the producer each. The two
    percentiles are estimates whose rank is off by at most 1 / ``accuracy`` of the records;
    the rest is exact. Negative delays (clocks that run ahead) are kept.
    """
    place = ("topic", "partition", "offset")
    delay = F.unix_micros("kafka_ts") - F.unix_micros("ts")
    records = (parse_events(raw, keep=(*place, "kafka_ts")).select(*place, "kafka_ts", delay.alias("delay"))
               .groupBy(*place).agg(F.min(F.struct("kafka_ts", "delay")).alias("r")).select("r.*"))
    hour = floor_to(F.col("kafka_ts"), MICROS["hour"]).alias("hour_start")
    delays = records.groupBy(hour).agg(
        F.count("*").alias("records"), (F.sum("delay") / F.count("*") / 1e6).alias("mean_latency"),
        F.percentile_approx("delay", [0.95, 0.99], accuracy).alias("p"), (F.max("delay") / 1e6).alias("max_latency"))
    seconds = records.groupBy(floor_to(F.col("kafka_ts"), MICROS["second"]).alias("kafka_ts")).agg(F.count("*").alias("n"))
    peaks = seconds.groupBy(hour).agg(F.max("n").alias("peak_per_second"))
    return delays.join(peaks, "hour_start").select(
        "hour_start", "records", "mean_latency", (F.col("p")[0] / 1e6).alias("p95_latency"),
        (F.col("p")[1] / 1e6).alias("p99_latency"), "max_latency", "peak_per_second")
