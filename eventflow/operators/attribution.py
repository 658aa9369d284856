"""Credit for purchases, shared among the ad clicks that came before them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions import json as J
from eventflow.functions.time import parse_instant, to_micros
from eventflow.operators.sequence import with_neighbor, with_range_count, with_running_totals

CLICK_COLUMNS = ("event_id", "user_id", "ts", "campaign_id")


def stored_clicks(event_log: DataFrame) -> DataFrame:
    """Ad clicks of the event table that name a user, a valid time and a campaign."""
    clicks = event_log.filter("event_type = 'ad_click' AND user_id <> 0").select(
        "event_id", "user_id", parse_instant(F.col("timestamp")).alias("ts"),
        J.path_text(J.parse(F.col("event_data")), "$.campaign_id").alias("campaign_id"))
    return clicks.filter("ts IS NOT NULL AND campaign_id IS NOT NULL")


def multi_touch_attribution(purchases: DataFrame, clicks: DataFrame, lookback="7 days") -> DataFrame:
    """Purchases that each campaign took part in, and its share of the credit for them.

    A purchase is shared equally among its user's clicks in the ``lookback`` before it,
    both ends included. ``purchases`` has event_id, user_id and ts, once each; ``clicks``
    has CLICK_COLUMNS and may repeat events. Purchases without clicks are summed up
    under a NULL campaign, so the credits add up to the number of purchases.

    No click is paired with a purchase. A click covers the purchases of a time span, and
    running totals at the two ends of the span give their number and their credit, so
    the work grows with the events even for users with very many of them.
    """
    span = to_micros(lookback)
    clicks = clicks.groupBy("event_id").agg(F.min(F.struct("user_id", "ts", "campaign_id")).alias("c")).select("event_id", "c.*")
    events = purchases.select("user_id", "ts", F.lit(True).alias("bought")).unionByName(
        clicks.select("user_id", "ts", F.lit(False).alias("bought")))
    counted = with_range_count(events, ["user_id"], F.col("bought"), ~F.col("bought"), span, 0, name="clicks")

    # A purchase counts once for a campaign: for the campaign's last click before it.
    follows = with_neighbor(clicks, ["user_id", "campaign_id"], ["ts", "event_id"], ["ts"])
    start = F.unix_micros("ts")
    end = start + F.lit(span + 1)

    def probe(at, credit: int, number: int):
        return F.struct(F.timestamp_micros(at).alias("at"), F.lit(credit).alias("credit_sign"), F.lit(number).alias("number_sign"))

    probes = follows.select("user_id", "campaign_id", F.inline(F.array(
        probe(start, -1, -1), probe(end, 1, 0), probe(F.least(end, F.unix_micros("next_ts")), 0, 1))))
    shares = counted.filter("clicks > 0").select("user_id", F.col("ts").alias("at"), (1 / F.col("clicks")).alias("share"))
    line = probes.withColumn("is_share", F.lit(0)).unionByName(shares.withColumn("is_share", F.lit(1)), allowMissingColumns=True)
    totals = with_running_totals(line, ["user_id"], ["at", "is_share"], ts="at", maxes={}, sums={
        "credit_before": F.coalesce("share", F.lit(0.0)), "number_before": F.col("is_share")})
    credited = (totals.filter("is_share = 0").groupBy("campaign_id")
                .agg(F.sum(F.col("number_sign") * F.col("number_before")).cast("long").alias("purchases"),
                     F.sum(F.col("credit_sign") * F.col("credit_before")).alias("credit")))
    alone = counted.filter("clicks = 0").agg(F.count("*").alias("purchases")).select(
        F.lit(None).cast("string").alias("campaign_id"), "purchases", F.col("purchases").cast("double").alias("credit"))
    return credited.unionByName(alone).filter("purchases > 0")
