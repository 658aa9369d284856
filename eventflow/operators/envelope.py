"""Envelope form of raw events and the event table built from it.

An envelope keeps the five common fields as columns and nests every other
top-level key, value unchanged, in ``event_data`` (JSON object text). Nothing is
validated beyond "is a JSON object without repeated keys", so no key is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions import json as J
from eventflow.functions.time import parse_instant, utc_date
from eventflow.schemas import ENVELOPE_KEYS

ENVELOPE_COLUMNS = ("user_id", "event_id", "tracking_id", "timestamp", "event_type", "event_data", "ts",
                    "event_date")
EVENT_TABLE_SCHEMA = ("user_id BIGINT, event_id STRING, tracking_id STRING, timestamp STRING, event_type STRING, "
                      "event_data STRING, ts TIMESTAMP, event_date DATE")


def flatten_events(raw: DataFrame, keep=()) -> DataFrame:
    """Envelopes of every raw record whose value is a JSON object; other records are dropped.

    ``keep`` lists raw columns (such as ``key``) passed through in front.
    """
    parsed = J.with_parsed(raw.select(*keep, "value"), "value", keep=keep)
    objects = parsed.filter(F.col("_v").isNotNull() & J.looks_like_object(F.col("value")))
    v = F.col("_v")
    ts_text = J.text(v, "timestamp")
    ts = parse_instant(ts_text)
    return objects.select(
        *keep,
        J.integer(v, "user_id").alias("user_id"),
        J.text(v, "event_id").alias("event_id"),
        J.text(v, "tracking_id").alias("tracking_id"),
        ts_text.alias("timestamp"),
        J.text(v, "event_type").alias("event_type"),
        J.object_without(v, ENVELOPE_KEYS).alias("event_data"),
        ts.alias("ts"),
        utc_date(ts).alias("event_date"))


def read_flattened(messages: DataFrame) -> DataFrame:
    """Envelope messages (``value`` JSON with event_data nested as an object) back to
    envelope columns: common fields typed, event_data as JSON object text."""
    parsed = J.with_parsed(messages.select("value"), "value")
    v = F.col("_v")
    data = F.variant_get(v, "$.event_data", "variant")
    ts_text = J.text(v, "timestamp")
    return parsed.filter(v.isNotNull() & J.looks_like_object(F.col("value"))).select(
        J.integer(v, "user_id").alias("user_id"), J.text(v, "event_id").alias("event_id"),
        J.text(v, "tracking_id").alias("tracking_id"), ts_text.alias("timestamp"),
        J.text(v, "event_type").alias("event_type"),
        F.when(F.schema_of_variant(data).startswith("OBJECT"), F.to_json(data)).alias("event_data"),
        parse_instant(ts_text).alias("ts"), utc_date(parse_instant(ts_text)).alias("event_date"))


def ad_clicks(envelopes: DataFrame) -> DataFrame:
    """Refined view: one row per stored ad click with campaign, platform and landing page.

    The same function serves a batch backfill over the table and a stream of newly
    landed rows.
    """
    data = J.parse(F.col("event_data"))
    return (envelopes.filter(F.col("event_type") == "ad_click")
            .select("event_id", "tracking_id", "timestamp",
                    J.path_text(data, "$.campaign_id").alias("campaign_id"),
                    J.path_text(data, "$.ad_platform").alias("ad_platform"),
                    J.path_text(data, "$.landing_page").alias("landing_page")))


def cluster_for_table(envelopes: DataFrame, partitions: int | None = None) -> DataFrame:
    """Order envelopes for the event table: by date, then ts, then event type.

    Range partitioning spreads a busy day over several tasks, and a hash of the event
    id at the end of the key does so for records without a timestamp. Each file holds
    a sorted range. Without ``partitions``, their number follows the shuffle settings.
    """
    order = [F.col(c).asc_nulls_first() for c in ("event_date", "ts", "event_type")]
    key = [*order, F.xxhash64("event_id").asc()]
    spread = envelopes.repartitionByRange(partitions, *key) if partitions else envelopes.repartitionByRange(*key)
    return spread.sortWithinPartitions(*order)


def write_event_table(envelopes: DataFrame, path: str, partitions: int | None = None) -> None:
    """Append envelopes to the Parquet event table partitioned by event_date.

    Appending never de-duplicates. Use a path no streaming sink writes to: a
    streaming file sink keeps its own log and would hide files added here.
    """
    (cluster_for_table(envelopes.select(*ENVELOPE_COLUMNS), partitions)
     .write.mode("append").partitionBy("event_date").parquet(path))


def read_event_table(spark, path: str) -> DataFrame:
    return spark.read.schema(EVENT_TABLE_SCHEMA).parquet(path)


ARRIVAL = ("kafka_ts", "topic", "partition", "offset")
STORED_COLUMNS = ("user_id", "event_id", "tracking_id", "timestamp", "event_type", "event_data")


def merge_events(table: DataFrame, raw: DataFrame) -> DataFrame:
    """The event table with newly arrived records: every event_id once.

    Rows of the table stay as they are. Of new records with the same event_id the first
    to arrive counts; missing values get the table's fillers, 0 and ''. Records without
    an event_id are left out (see :func:`unmergeable_records`). Merging the same
    records again changes nothing.
    """
    arrived = flatten_events(raw, keep=ARRIVAL).filter("event_id <> ''").select(
        F.coalesce("user_id", F.lit(0)).cast("long").alias("user_id"), "event_id",
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("tracking_id", "timestamp", "event_type")], "event_data",
        F.struct(F.lit(1).alias("new"), *ARRIVAL).alias("_order"))
    stored = table.select(*STORED_COLUMNS, F.struct(
        F.lit(0).alias("new"), *[F.lit(None).cast(raw.schema[c].dataType).alias(c) for c in ARRIVAL]).alias("_order"))
    rest = [c for c in STORED_COLUMNS if c != "event_id"]
    return (stored.unionByName(arrived).groupBy("event_id").agg(F.min_by(F.struct(*rest), "_order").alias("_e"))
            .select(*[F.col(c if c == "event_id" else f"_e.{c}").alias(c) for c in STORED_COLUMNS]))


def unmergeable_records(raw: DataFrame) -> DataFrame:
    """Raw records that are no JSON object or have no event_id, unchanged, for a quarantine table."""
    keep = (*ARRIVAL, "key")
    parsed = J.with_parsed(raw.select(*keep, "value"), "value", keep=keep)
    usable = J.looks_like_object(F.col("value")) & (J.text(F.col("_v"), "event_id") != "")
    return parsed.filter(~F.coalesce(usable, F.lit(False))).drop("_v")
