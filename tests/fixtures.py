"""Builders for small raw-topic inputs used by the unit tests (all records are made up)."""

from __future__ import annotations

import datetime as dt
import json

from eventflow.schemas import TABLE_SCHEMAS

BASE = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def iso(seconds: float) -> str:
    t = BASE + dt.timedelta(seconds=seconds)
    text = t.strftime("%Y-%m-%dT%H:%M:%S")
    if t.microsecond:
        text += f".{t.microsecond:06d}"
    return text + "Z"


def event(event_id, event_type, seconds, user_id=1, tracking_id="t1", **fields):
    record = {"event_id": event_id, "timestamp": iso(seconds), "user_id": user_id, "event_type": event_type}
    if tracking_id is not None:
        record["tracking_id"] = tracking_id
    defaults = {
        "ad_impression": {"campaign_id": "c1", "ad_platform": "facebook", "device": "mobile"},
        "ad_click": {"campaign_id": "c1", "ad_platform": "facebook", "landing_page": "/home"},
        "landing_page_view": {"campaign_id": "c1", "landing_page": "/home", "referrer": "facebook"},
        "add_to_cart": {"product_id": "p1"},
        "checkout_start": {"cart_items": ["p1"]},
        "purchase": {"order_id": "o-" + event_id},
    }.get(event_type, {})
    record.update(defaults)
    record.update(fields)
    return json.dumps(record)


def raw_frame(spark, values):
    rows = [("user-events", 0, i, BASE + dt.timedelta(seconds=i), None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["raw_events"])
