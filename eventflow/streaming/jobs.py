"""Structured Streaming jobs over the raw topic and the sensor feed.

Each ``*_stream`` function takes a streaming DataFrame shaped like the raw topic
(``topic, partition, offset, kafka_ts, key, value``) or like the readings table
and returns the streaming result; ``start_*`` functions attach the checkpointed
sinks. Results are emitted in append mode once event time (the watermark) has
passed the point where they can no longer change, so every row is emitted
once; sinks with a checkpoint make restarts exactly-once for files.

Event time is the payload ``ts``. ``lateness`` must cover the input's disorder:
rows later than that behind the watermark are dropped by Spark.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions.steps import step_number
from eventflow.functions.time import to_micros
from eventflow.operators.checkout import CHECKOUT, PURCHASE, user_key
from eventflow.operators.customers import enrich_events
from eventflow.operators.envelope import flatten_events
from eventflow.operators.validate import parse_events
from eventflow.schemas import FUNNEL_STEPS

DEFAULT_LATENESS = "7 hours"


def _duration(value) -> str:
    """A duration as Spark interval text, exact to the microsecond."""
    return f"{to_micros(value)} microseconds"


def timed_events(raw: DataFrame, lateness=DEFAULT_LATENESS, distinct: bool = True,
                 name: str = "events", types=None) -> DataFrame:
    """Valid events with an event-time watermark; copies of an event are dropped once.

    The observation right after the watermark keeps the optimizer from pushing a
    later event-type filter below it, so every valid event, not only the types a
    job keeps, advances event time and results are emitted without waiting. Only the
    named ``types`` are kept in the de-duplication state.
    """
    events = _in_event_time(parse_events(raw), lateness, name)
    if types:
        events = events.filter(F.col("event_type").isin(*types))
    return events.dropDuplicatesWithinWatermark(["event_id"]) if distinct else events


def _in_event_time(events: DataFrame, lateness, name: str) -> DataFrame:
    return (events.withWatermark("ts", _duration(lateness))
            .observe(f"{name}_seen", F.count(F.lit(1)).alias("events")))


def checkout_feed(raw: DataFrame) -> DataFrame:
    """Checkouts and purchases of one micro-batch, with its newest event of any type.

    The newest event lets event time advance in the jobs that read the feed.
    """
    events = parse_events(raw)
    newest = events.agg(F.max_by(F.struct(*events.columns), F.col("ts")).alias("e")).filter("e IS NOT NULL").select("e.*")
    return events.filter(F.col("event_type").isin(CHECKOUT, PURCHASE)).unionByName(newest)


def read_checkout_feed(raw: DataFrame, path: str) -> DataFrame:
    """A stream of the feed of ``raw`` written to ``path`` in batches.

    A replayed batch repeats events, which change no alert.
    """
    return raw.sparkSession.readStream.schema(parse_events(raw).schema).parquet(f"{path}/batch_id=*/attempt=*")


def abandoned_checkout_stream(raw: DataFrame, timeout="30 seconds", lateness=DEFAULT_LATENESS) -> DataFrame:
    """Abandoned-checkout alerts as a stream over the raw topic."""
    return abandoned_in_feed(parse_events(raw), timeout, lateness)


def abandoned_in_feed(events: DataFrame, timeout="30 seconds", lateness=DEFAULT_LATENESS) -> DataFrame:
    """Abandoned-checkout alerts as a stream over valid events, copies of an event included.

    Per user, checkouts and purchases form sessions that stay open while the next
    such event follows within ``timeout``; a session whose last event (by ts,
    checkout before purchase, event_id) is a checkout closes as an abandonment.
    The session's state is one running ``max_by`` per user, so the state stays
    one row per open session however many events a user sends.
    """
    events = (_in_event_time(events, lateness, "checkout_alerts")
              .filter(F.col("event_type").isin(CHECKOUT, PURCHASE))
              .withColumn("_rank", F.when(F.col("event_type") == CHECKOUT, 0).otherwise(1)))
    last = F.max_by(F.struct("event_id", "timestamp", "user_id", "cart_items", "event_type", "email", "ts",
                             "_rank"),
                    F.struct("ts", "_rank", "event_id"))
    sessions = (events.groupBy("user_id", F.session_window("ts", _duration(timeout)))
                .agg(last.alias("c")))
    t = to_micros(timeout)
    return (sessions.filter(F.col("c._rank") == 0)
            .select(user_key(F.col("c.user_id")).alias("key"), "c.event_id", "c.timestamp", "c.user_id",
                    "c.cart_items", "c.event_type", "c.email",
                    F.timestamp_micros(F.unix_micros(F.col("c.ts")) + F.lit(t)).alias("abandoned_at")))


def alert_message_value(alerts: DataFrame) -> DataFrame:
    """Alert rows plus the JSON message value (the checkout's own six fields)."""
    value = F.to_json(F.struct("event_id", "timestamp", "user_id", "cart_items", "event_type", "email"),
                      {"ignoreNullFields": "true"})
    return alerts.withColumn("value", value)


def _bucket(ts, width_us: int):
    return F.floor(F.unix_micros(ts) / F.lit(width_us))


def _no_purchase_within(raw: DataFrame, anchor_type: str, before, after, columns,
                        lateness=DEFAULT_LATENESS) -> DataFrame:
    """Anchor events with no purchase of the same user in [ts - before, ts + after], as a stream.

    A stream-stream left outer join on (user_id, time bucket) with an event-time
    range condition; an anchor's NULL-matched row is emitted once the watermark
    passes its window, and matched rows are dropped. Buckets one window wide keep
    each join state key small even for a very active user. Only anchors lose their
    copies before the join: another copy of a purchase changes no result.
    """
    b, a = to_micros(before), to_micros(after)
    width = max(b, a, 1)
    events = timed_events(raw, lateness, distinct=False, types=(anchor_type, PURCHASE))
    anchors = (events.filter(F.col("event_type") == anchor_type).dropDuplicatesWithinWatermark(["event_id"])
               .withColumn("_bk", _bucket(F.col("ts"), width)))
    shifts = [-1, 0] + ([1] if b > 0 else [])
    purchases = (events.filter(F.col("event_type") == PURCHASE)
                 .select(F.col("user_id").alias("_u"), F.col("ts").alias("_pts"), F.col("event_id").alias("_pid"))
                 .withColumn("_bk", F.explode(F.array(*[_bucket(F.col("_pts"), width) + s for s in shifts]))))
    cond = ((anchors["user_id"] == purchases["_u"]) & (anchors["_bk"] == purchases["_bk"])
            & (purchases["_pts"] >= anchors["ts"] - F.expr(f"INTERVAL {b} MICROSECONDS"))
            & (purchases["_pts"] <= anchors["ts"] + F.expr(f"INTERVAL {a} MICROSECONDS")))
    joined = anchors.join(purchases, cond, "leftOuter")
    return joined.filter(F.col("_pid").isNull()).select(*columns)


def unmatched_checkouts_stream(raw: DataFrame, window="10 seconds", lateness=DEFAULT_LATENESS) -> DataFrame:
    """Checkouts with no purchase of the same user within +/- ``window``, as a stream."""
    return _no_purchase_within(raw, CHECKOUT, window, window,
                               ["event_id", "timestamp", "ts", "user_id", "cart_items", "email"], lateness)


def retargeting_offers_stream(raw: DataFrame, wait="10 minutes", lateness=DEFAULT_LATENESS) -> DataFrame:
    """A discount offer per ad click once ``wait`` passes without a purchase by that user."""
    clicks = _no_purchase_within(raw, "ad_click", 0, wait,
                                 ["event_id", "user_id", "tracking_id", "campaign_id", "ad_platform", "ts"], lateness)
    return clicks.withColumn("offer_at", F.timestamp_micros(F.unix_micros(F.col("ts")) + F.lit(to_micros(wait))))


def windowed_funnel_stream(raw: DataFrame, size="1 hour", lateness=DEFAULT_LATENESS) -> DataFrame:
    """Per tumbling window: events of each funnel step and the ratio to the previous step."""
    counts = (timed_events(raw, lateness).groupBy(F.window("ts", _duration(size)))
              .agg(*[F.count_if(F.col("event_type") == name).alias(f"_c{i}")
                     for i, name in enumerate(FUNNEL_STEPS, start=1)]))
    rows = counts.select("window", F.explode(F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(name).alias("event_type"), F.col(f"_c{i}").alias("events"),
                 (F.lit(None).cast("double") if i == 1
                  else F.try_divide(F.col(f"_c{i}").cast("double"), F.col(f"_c{i - 1}"))).alias("ratio"))
        for i, name in enumerate(FUNNEL_STEPS, start=1)])).alias("r"))
    return rows.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                       "r.step", "r.event_type", "r.events", "r.ratio")


def velocity_alert_stream(raw: DataFrame, event_type="purchase", n: int = 3, within="24 hours",
                          slide="1 hour", lateness=DEFAULT_LATENESS) -> DataFrame:
    """Users with at least ``n`` events of a type inside a sliding window, once the window closes."""
    return _busy_windows(timed_events(raw, lateness, types=(event_type,)), "user_id", n, within, slide, "events")


def _busy_windows(events: DataFrame, key: str, n: int, within, slide, name: str) -> DataFrame:
    """Sliding windows with at least ``n`` events of a key.

    Events are counted once in short panes that divide every window; only the pane
    counts are copied into the windows that slide over them.
    """
    pane = f"{gcd(to_micros(within), to_micros(slide))} microseconds"
    panes = events.groupBy(key, F.window("ts", pane).alias("pane")).agg(F.count(F.lit(1)).alias("_n"))
    counts = (panes.groupBy(key, F.window(F.window_time("pane"), _duration(within), _duration(slide)).alias("window"))
              .agg(F.sum("_n").alias(name)))
    return (counts.filter(F.col(name) >= n)
            .select(key, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), name))


def ip_velocity_alert_stream(raw: DataFrame, profiles: DataFrame, n: int = 50, within="10 seconds", slide="1 second",
                             lateness=DEFAULT_LATENESS) -> DataFrame:
    """IP addresses with at least ``n`` purchases of any users inside a sliding window, once it closes.

    A purchase has the address of its user's current profile; without one it is ignored.
    """
    purchases = enrich_events(timed_events(raw, lateness, types=(PURCHASE,)), profiles, ("ip_address",))
    return _busy_windows(purchases.filter("ip_address IS NOT NULL"), "ip_address", n, within, slide, "purchases")


def campaign_dropoff_stream(raw: DataFrame, start="ad_impression", end="ad_click", size="1 day", below: float = 0.2,
                            lateness=DEFAULT_LATENESS) -> DataFrame:
    """Campaigns with fewer than ``below`` ``end`` events per ``start`` event in a window, once it closes.

    ``start`` and ``end`` are event types that carry a campaign.
    """
    events = timed_events(raw, lateness, types=(start, end)).filter("campaign_id IS NOT NULL")
    counts = events.groupBy(F.window("ts", _duration(size)), "campaign_id").agg(
        F.count_if(F.col("event_type") == start).alias("started"), F.count_if(F.col("event_type") == end).alias("continued"))
    return (counts.filter("started > 0").withColumn("rate", F.col("continued") / F.col("started")).filter(F.col("rate") < below)
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "campaign_id",
                    "started", "continued", "rate"))


def journey_session_stream(raw: DataFrame, gap="30 minutes", lateness=DEFAULT_LATENESS) -> DataFrame:
    """Sessions of each journey split by inactivity longer than ``gap``, emitted once closed."""
    events = timed_events(raw, lateness).filter(F.col("tracking_id").isNotNull())
    sessions = (events.groupBy("tracking_id", F.session_window("ts", _duration(gap)))
                .agg(F.min("ts").alias("session_start"), F.count(F.lit(1)).alias("events"),
                     F.max(step_number(F.col("event_type"))).alias("max_step"),
                     F.coalesce(F.bool_or(F.col("event_type") == PURCHASE), F.lit(False)).alias("purchased")))
    return sessions.select("tracking_id", "session_start", F.col("session_window.end").alias("session_end"),
                           "events", F.col("max_step").cast("int").alias("max_step"), "purchased")


def envelope_stream(raw: DataFrame) -> DataFrame:
    """Envelopes of every raw record (stateless), with the original key for publishing."""
    return flatten_events(raw, keep=("key",))


def envelope_messages(envelopes: DataFrame) -> DataFrame:
    """``(key, value)`` messages for the flattened topic; event_data nested as a JSON object."""
    body = F.struct(*[F.col(c) for c in ("event_id", "tracking_id", "timestamp", "user_id", "event_type")],
                    F.try_parse_json(F.col("event_data")).alias("event_data"))
    return envelopes.select("key", F.to_json(body).alias("value"))


def current_value_stream(readings: DataFrame) -> DataFrame:
    """Running current value per (sensor, metric), for update-mode sinks."""
    pick = F.max_by(F.struct("value", "ts"), F.struct("ts", "value"))
    return (readings.filter(F.col("value").isNotNull()).groupBy("sensor", "metric")
            .agg(pick.alias("c")).select("sensor", "metric", "c.value", "c.ts"))


def latest_checkout_stream(raw: DataFrame) -> DataFrame:
    """Running latest checkout per user, for update-mode sinks."""
    row = F.struct("event_id", "ts", "cart_items", "email")
    return (parse_events(raw).filter(F.col("event_type") == CHECKOUT).groupBy("user_id")
            .agg(F.max_by(row, F.struct("ts", "event_id")).alias("c"))
            .select("user_id", "c.event_id", "c.ts", "c.cart_items", "c.email"))
