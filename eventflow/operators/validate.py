"""Decoding and validation of raw producer events.

Every raw record is parsed once into a VARIANT. The first failing rule names the
row's ``error``; rows without one become typed events. A bad record never fails a
job: it is kept with its reason, so it can be quarantined or counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions import json as J
from eventflow.functions.time import parse_instant, utc_date
from eventflow.schemas import (FIELDS_BY_TYPE, FUNNEL_STEPS, OPTIONAL_TEXT_FIELDS, REQUIRED_TEXT_FIELDS,
                               TYPED_FIELDS)

# Columns of a decoded event, in output order.
EVENT_COLUMNS = ("event_id", "tracking_id", "timestamp", "ts", "user_id", "event_type") + TYPED_FIELDS
VALIDATED_COLUMNS = ("partition", "offset", "error", "event_id", "tracking_id", "timestamp", "ts", "user_id",
                     "event_type") + TYPED_FIELDS

_CHECKED_KEYS = ("event_id", "timestamp", "user_id", "event_type", "tracking_id") + TYPED_FIELDS


def _all(conditions) -> Column:
    conditions = list(conditions)
    return reduce(lambda a, b: a & b, conditions) if conditions else F.lit(True)


def _value(key: str, kind: str = "string") -> Column:
    return F.try_variant_get(F.col("_f")[key], "$", kind)


def _checked(raw: DataFrame, keep) -> DataFrame:
    """Parsed records with each checked key's JSON type and the validation error."""
    parsed = J.with_parsed(raw.select(*keep, F.col("value").alias("_text")), "_text", keep=keep)
    v = F.col("_v")
    fields = parsed.select(*keep, "_text", "_v", J.once(J.fields(v, _CHECKED_KEYS).alias("_f")))
    kinds = fields.select(*keep, "_text", "_v", "_f", J.once(
        _value("event_type").alias("_type"), _value("timestamp").alias("_time"),
        *[J.kind(F.col("_f")[k]).alias(f"_k_{k}") for k in _CHECKED_KEYS]))

    def k(name: str) -> Column:
        return F.col(f"_k_{name}")

    def is_text(name: str) -> Column:
        return F.coalesce(k(name) == "STRING", F.lit(False))

    def optional_text(name: str) -> Column:
        return k(name).isNull() | (k(name) == "VOID") | (k(name) == "STRING")

    cart = _value("cart_items", "array<string>")
    cart_ok = (F.coalesce(k("cart_items").isin("ARRAY<STRING>", "ARRAY<VOID>"), F.lit(False))
               & F.coalesce(F.forall(cart, lambda x: x.isNotNull()), F.lit(False)))

    type_rules = None
    for t in FUNNEL_STEPS:
        rule = _all([is_text(f) for f in REQUIRED_TEXT_FIELDS[t]]
                    + ([cart_ok] if t == "checkout_start" else [])
                    + [optional_text(f) for f in OPTIONAL_TEXT_FIELDS.get(t, ())])
        type_rules = (F.when(F.col("_type") == t, rule) if type_rules is None
                      else type_rules.when(F.col("_type") == t, rule))
    fields_ok = (is_text("event_id") & is_text("timestamp")
                 & F.coalesce(k("user_id").isin(*J.INTEGER_KINDS), F.lit(False))
                 & optional_text("tracking_id") & type_rules.otherwise(F.lit(False)))

    ts = parse_instant(F.col("_time"))
    error = (F.when(v.isNull(), F.lit("malformed_json"))
             .when(~J.looks_like_object(F.col("_text")), F.lit("not_an_object"))
             .when(~F.coalesce(k("event_type") == "STRING", F.lit(False))
                   | ~F.coalesce(F.col("_type").isin(*FUNNEL_STEPS), F.lit(False)), F.lit("unknown_event_type"))
             .when(~fields_ok, F.lit("invalid_field"))
             .when(ts.isNull(), F.lit("invalid_timestamp")))
    checked = kinds.select(*keep, "_v", "_f", "_type", "_time", *[k(n) for n in _CHECKED_KEYS], error.alias("error"))
    return checked


def _typed_columns(only_valid: Column | None):
    """Typed event columns read from the checked fields; wrapped in ``only_valid`` when given."""
    def k(name: str) -> Column:
        return F.col(f"_k_{name}")

    def guard(value: Column, condition: Column | None = None) -> Column:
        cond = condition if only_valid is None else (only_valid if condition is None else only_valid & condition)
        return value if cond is None else F.when(cond, value)

    def typed(name: str) -> Column:
        carriers = [t for t in FUNNEL_STEPS if name in FIELDS_BY_TYPE[t]]
        if name == "cart_items":
            value = _value("cart_items", "array<string>")
        else:
            value = F.when(k(name) == "STRING", _value(name))
        return guard(value, F.col("_type").isin(*carriers)).alias(name)

    return [
        guard(_value("event_id")).alias("event_id"),
        guard(F.when(k("tracking_id") == "STRING", _value("tracking_id"))).alias("tracking_id"),
        guard(F.col("_time")).alias("timestamp"),
        guard(parse_instant(F.col("_time"))).alias("ts"),
        guard(_value("user_id", "bigint")).alias("user_id"),
        guard(F.col("_type")).alias("event_type"),
        *[typed(n) for n in TYPED_FIELDS],
    ]


def decode_events(raw: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """Decode ``value`` JSON into typed event columns plus an ``error`` column.

    ``keep`` lists raw columns passed through unchanged. ``error`` is the first of
    malformed_json, not_an_object, unknown_event_type, invalid_field and
    invalid_timestamp that applies, else NULL; typed columns are NULL unless the
    row is valid.
    """
    checked = _checked(raw, keep)
    return checked.select(*keep, "error", *_typed_columns(F.col("error").isNull()))


def validate_events(raw: DataFrame) -> DataFrame:
    """Every raw record with its validation error (NULL when valid) and typed columns."""
    return decode_events(raw).select(*VALIDATED_COLUMNS)


def quarantine(raw: DataFrame) -> DataFrame:
    """The invalid records, with their error and the original key and value, for a dead-letter sink."""
    keep = ("topic", "partition", "offset", "kafka_ts", "key", "_raw_value")
    checked = _checked(raw.withColumn("_raw_value", F.col("value")), keep)
    return (checked.filter(F.col("error").isNotNull())
            .select("topic", "partition", "offset", "kafka_ts", "key", F.col("_raw_value").alias("value"), "error"))


def validation_outcomes(raw: DataFrame, keep=("kafka_ts",)) -> DataFrame:
    """``keep`` columns and the validation error of every raw record (NULL when valid)."""
    return _checked(raw, keep).select(*keep, "error")


def parse_events(raw: DataFrame, keep=(), types=None) -> DataFrame:
    """Valid typed events, duplicate deliveries included (one row per valid record).

    ``types`` names the event types to keep; all by default.
    """
    valid = _checked(raw, keep).filter(F.col("error").isNull())
    if types:
        valid = valid.filter(F.col("_type").isin(*types))
    return valid.select(*keep, *_typed_columns(None))


def correct_event_times(raw: DataFrame, source_tz: str = "UTC-03:00") -> DataFrame:
    """Valid records with the true time of events whose producer marked its clock time as UTC.

    A timestamp ending in Z is read as local time in ``source_tz``; one with a numeric
    offset is right already. Returns topic, partition, offset, key, event_id, ts and
    value, the event's JSON object with only its timestamp changed. Copies stay.
    """
    keep = ("topic", "partition", "offset", "key", "_raw_value")
    valid = _checked(raw.withColumn("_raw_value", F.col("value")), keep).filter(F.col("error").isNull())
    text = F.try_variant_get(F.col("_v"), "$.timestamp", "string")
    stated = parse_instant(text)
    marked = valid.select("*", text.endswith("Z").alias("_local"),
                          F.when(text.endswith("Z"), F.to_utc_timestamp(stated, source_tz)).otherwise(stated).alias("ts"))
    others = F.map_filter(F.try_variant_get(F.col("_v"), "$", "map<string,variant>"), lambda k, _: k != "timestamp")
    written = F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    changed = F.to_json(F.map_concat(others, F.create_map(F.lit("timestamp"), F.parse_json(F.concat(F.lit('"'), written, F.lit('"'))))))
    return marked.select("topic", "partition", "offset", "key",
                         F.try_variant_get(F.col("_v"), "$.event_id", "string").alias("event_id"), "ts",
                         F.when(F.col("_local"), changed).otherwise(F.col("_raw_value")).alias("value"))


def valid_events(raw: DataFrame, columns=None, types=None) -> DataFrame:
    """Valid typed events, one row per distinct event_id.

    Copies of an event (producer retries, re-delivered records) carry identical
    payloads, so keeping any one per event_id is exact. The de-duplication hashes
    on event_id (uniform UUIDs, so no hot key) and combines copies map-side. Only
    events of the named ``types`` are shuffled for it.

    Without ``columns`` it is ``dropDuplicates``, whose unused columns Catalyst
    prunes per query. Queries that use the events twice (an aggregate joined back,
    a bucket-edge repair) pass the ``columns`` they need: the row is then reduced
    with a deterministic aggregate over one struct of exactly those columns, so
    both uses share one de-duplication shuffle and the topic is parsed once
    (``dropDuplicates`` relies on ``first``, which Spark never reuses).
    """
    if columns is None:
        return parse_events(raw, types=types).dropDuplicates(["event_id"])
    rest = [c for c in columns if c != "event_id"]
    parsed = parse_events(raw, types=types).select("event_id", *rest)
    # Copies are identical, so the maximum over a constant key is any copy.
    one = parsed.groupBy("event_id").agg(F.max_by(F.struct(*rest), F.lit(0)).alias("_e"))
    return one.select("event_id", *[F.col(f"_e.{c}").alias(c) for c in rest])


TYPED_EVENT_SCHEMA = ("event_id STRING, tracking_id STRING, timestamp STRING, ts TIMESTAMP, user_id BIGINT, "
                      "event_type STRING, campaign_id STRING, ad_platform STRING, device STRING, landing_page STRING, "
                      "referrer STRING, product_id STRING, cart_items ARRAY<STRING>, email STRING, order_id STRING, "
                      "payment_method STRING, event_date DATE")


def write_typed_events(raw: DataFrame, path: str) -> None:
    """Land distinct valid events as a typed Parquet table partitioned by UTC date.

    Reports that run many times over the same history read this table instead of
    the raw topic: the JSON is parsed and de-duplicated once, and each report then
    scans only the columns and dates it needs.
    """
    typed = valid_events(raw).withColumn("event_date", utc_date(F.col("ts")))
    (typed.repartitionByRange(F.col("event_date"), F.col("user_id"), F.col("ts"))
     .sortWithinPartitions("event_date", "user_id", "ts")
     .write.mode("errorifexists").partitionBy("event_date").parquet(path))


def read_typed_events(spark, path: str) -> DataFrame:
    """The typed event table written by :func:`write_typed_events` (same columns as :func:`valid_events`)."""
    return spark.read.schema(TYPED_EVENT_SCHEMA).parquet(path).select(*EVENT_COLUMNS)
