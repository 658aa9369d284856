"""Checkout and purchase logic: abandonment, pending state and interval joins.

Ordering rule shared by all per-user sequences: ``(ts, checkout before purchase,
event_id)``, so a checkout and a purchase at the same instant resolve in favour
of the purchase clearing the checkout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.time import instant, to_micros
from eventflow.operators.sequence import with_neighbor, with_next_within, with_range_count, with_range_matches

CHECKOUT = "checkout_start"
PURCHASE = "purchase"
ORDER = ("ts", "_rank", "event_id")

CHECKOUT_COLUMNS = ("event_id", "tracking_id", "timestamp", "ts", "user_id", "cart_items", "email")
PURCHASE_COLUMNS = ("event_id", "tracking_id", "timestamp", "ts", "user_id", "order_id", "payment_method")
ALERT_COLUMNS = ("key", "event_id", "timestamp", "user_id", "cart_items", "event_type", "email", "abandoned_at")


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def checkout_events(events: DataFrame) -> DataFrame:
    """Valid checkout_start events with their own fields."""
    return events.filter(F.col("event_type") == CHECKOUT).select(*CHECKOUT_COLUMNS)


def purchase_events(events: DataFrame) -> DataFrame:
    """Valid purchase events with their own fields."""
    return events.filter(F.col("event_type") == PURCHASE).select(*PURCHASE_COLUMNS)


def user_key(user_id: Column) -> Column:
    """The decimal text of a user id, used as a message key."""
    return user_id.cast("string")


def events_keyed_by_user(events: DataFrame) -> DataFrame:
    """Checkout and purchase events re-keyed by user instead of by journey."""
    return (events.filter(F.col("event_type").isin(CHECKOUT, PURCHASE))
            .select(user_key(F.col("user_id")).alias("key"), "event_id", "event_type", "user_id", "ts"))


def _ranked(events: DataFrame, as_of=None) -> DataFrame:
    picked = events.filter(F.col("event_type").isin(CHECKOUT, PURCHASE))
    if as_of is not None:
        picked = picked.filter(F.col("ts") <= instant(as_of))
    return picked.withColumn("_rank", F.when(F.col("event_type") == CHECKOUT, 0).otherwise(1))


def checkout_sequence(events: DataFrame, as_of=None) -> DataFrame:
    """Checkouts and purchases (up to ``as_of``) with ``_rank``: 0 for a checkout, 1 for a purchase."""
    return _ranked(events, as_of)


def checkout_outcomes(events: DataFrame, timeout="30 seconds", as_of=None,
                      bucket_us: int | None = None) -> DataFrame:
    """Every checkout with ``abandoned`` (no later checkout or purchase of the user
    within ``timeout``) and ``abandoned_at = ts + timeout``.

    A follower exactly ``timeout`` later still cancels. With ``as_of`` only events up
    to that instant are seen and a checkout must also have timed out by then; without
    it the input is taken as complete.
    """
    t = to_micros(timeout)
    ranked = _ranked(events, as_of)
    seq = with_next_within(ranked, ["user_id"], list(ORDER), ["event_id"], t, prefix="next_",
                           bucket_us=bucket_us)
    abandoned = F.col("next_event_id").isNull()
    if as_of is not None:
        abandoned = abandoned & (_micros(F.col("ts")) + F.lit(t) <= _micros(instant(as_of)))
    return (seq.filter(F.col("_rank") == 0)
            .select(*[c for c in events.columns],
                    abandoned.alias("abandoned"),
                    F.timestamp_micros(_micros(F.col("ts")) + F.lit(t)).alias("abandoned_at")))


def abandoned_checkouts(events: DataFrame, timeout="30 seconds", as_of=None,
                        bucket_us: int | None = None) -> DataFrame:
    """Abandoned checkouts as alert rows keyed by user (see :func:`checkout_outcomes`)."""
    return (checkout_outcomes(events, timeout, as_of, bucket_us).filter(F.col("abandoned"))
            .select(user_key(F.col("user_id")).alias("key"), "event_id", "timestamp", "user_id", "cart_items",
                    "event_type", "email", "abandoned_at"))


def latest_checkouts(events: DataFrame) -> DataFrame:
    """Each user's most recent checkout (greatest ts, then greatest event_id)."""
    row = F.struct("event_id", "ts", "cart_items", "email")
    return (events.filter(F.col("event_type") == CHECKOUT)
            .groupBy("user_id")
            .agg(F.max_by(row, F.struct("ts", "event_id")).alias("c"))
            .select("user_id", "c.event_id", "c.ts", "c.cart_items", "c.email"))


def pending_checkouts(events: DataFrame, as_of, timeout="30 seconds") -> DataFrame:
    """Checkouts still waiting at ``as_of``: the user's last event up to then is this
    checkout and it has not yet timed out."""
    t = to_micros(timeout)
    row = F.struct("event_id", "ts", "cart_items", "email", "_rank")
    last = (_ranked(events, as_of).groupBy("user_id")
            .agg(F.max_by(row, F.struct(*ORDER)).alias("c")))
    return (last.filter((F.col("c._rank") == 0)
                        & (_micros(F.col("c.ts")) + F.lit(t) > _micros(instant(as_of))))
            .select("user_id", "c.event_id", "c.ts", "c.cart_items", "c.email"))


def join_checkouts_purchases(events: DataFrame, window="10 seconds") -> DataFrame:
    """Every checkout paired with each purchase of the same user within +/- ``window``.

    A checkout with no such purchase gives one row with NULL purchase columns. The
    pairs come from a range frame over each user's time buckets
    (:func:`with_range_matches`), so a checkout only meets purchases from its own
    window and the events are read once.
    """
    w = to_micros(window)
    picked = events.select("user_id", "event_id", "ts", "event_type", "order_id")
    matched = with_range_matches(picked, ["user_id"], F.col("event_type") == CHECKOUT,
                                 F.col("event_type") == PURCHASE, w, w, carry=("event_id", "ts", "order_id"))
    pairs = matched.select("user_id", F.col("event_id").alias("checkout_event_id"),
                           F.col("ts").alias("checkout_ts"), F.explode_outer("_matched").alias("p"))
    return pairs.select("user_id", "checkout_event_id", "checkout_ts", F.col("p.event_id").alias("purchase_event_id"),
                        F.col("p.ts").alias("purchase_ts"), F.col("p.order_id").alias("order_id"))


def _without_purchase(events: DataFrame, anchor_type: str, before_us: int, after_us: int,
                      columns) -> DataFrame:
    """Events of ``anchor_type`` with no purchase of the same user in [ts - before, ts + after]."""
    counted = with_range_count(events, ["user_id"], F.col("event_type") == anchor_type,
                               F.col("event_type") == PURCHASE, before_us, after_us, name="_purchases")
    return counted.filter(F.col("_purchases") == 0).select(*columns)


def unmatched_checkouts(events: DataFrame, window="10 seconds") -> DataFrame:
    """Checkouts with no purchase of the same user within +/- ``window`` (inclusive)."""
    w = to_micros(window)
    return _without_purchase(events, CHECKOUT, w, w,
                             ("event_id", "timestamp", "ts", "user_id", "cart_items", "email"))


def retargeting_candidates(events: DataFrame, wait="10 minutes") -> DataFrame:
    """Ad clicks with no purchase of the same user in [click ts, click ts + wait].

    ``offer_at`` is when the discount offer should go out.
    """
    w = to_micros(wait)
    clicks = _without_purchase(events, "ad_click", 0, w,
                               ("event_id", "user_id", "tracking_id", "campaign_id", "ad_platform", "ts"))
    return clicks.withColumn("offer_at", F.timestamp_micros(_micros(F.col("ts")) + F.lit(w)))


def checkout_purchase_latencies(events: DataFrame) -> DataFrame:
    """Purchases directly preceded (in the user's order) by a checkout, with the gap in seconds."""
    ranked = _ranked(events)
    seq = with_neighbor(ranked, ["user_id"], list(ORDER), ["ts", "_rank"], direction="prev", prefix="prev_")
    return (seq.filter((F.col("_rank") == 1) & (F.col("prev__rank") == 0))
            .select("user_id", "event_id", "payment_method",
                    ((_micros(F.col("ts")) - _micros(F.col("prev_ts"))) / F.lit(1_000_000.0)).alias("latency")))


def checkout_purchase_latency_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and tail checkout-to-purchase time per payment method.

    ``percentile_approx`` keeps a mergeable sketch per group, so the aggregation
    combines map-side and stays balanced whatever the group sizes.
    """
    q = F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy)
    return (checkout_purchase_latencies(events).groupBy("payment_method")
            .agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q"))
            .select("payment_method", "pairs", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))
