"""Encoding typed events back to the producer's JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.schemas import TYPED_FIELDS

# Key order of an encoded message: common fields, the journey key, then the type's own fields.
MESSAGE_FIELDS = ("event_id", "timestamp", "user_id", "event_type", "tracking_id") + TYPED_FIELDS


def encode_events(events: DataFrame) -> DataFrame:
    """One snake_case JSON object per typed event; NULL fields are left out.

    Typed columns a type does not carry are NULL, so each message holds exactly the
    keys of its type. Decoding ``value`` gives the same typed row back.
    """
    payload = F.to_json(F.struct(*[F.col(c) for c in MESSAGE_FIELDS]), {"ignoreNullFields": "true"})
    return events.select("event_id", payload.alias("value"))


def to_messages(events: DataFrame, key: str = "tracking_id") -> DataFrame:
    """``(key, value)`` messages for a topic keyed by ``key`` (journey by default)."""
    payload = F.to_json(F.struct(*[F.col(c) for c in MESSAGE_FIELDS]), {"ignoreNullFields": "true"})
    return events.select(F.col(key).cast("string").alias("key"), payload.alias("value"))
