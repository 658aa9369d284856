"""Which campaigns sell, reach people or suddenly lose them.

Events are reduced to counts or sketches by campaign. Only these, whose size depends on
the number of campaigns and hours, are worked on as a whole.
"""

from __future__ import annotations

from math import lgamma, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions import json as J
from eventflow.functions.time import MICROS, floor_to, instant
from eventflow.operators.journeys import PURCHASE, journeys
from eventflow.operators.sequence import with_neighbor

IMPRESSION, CLICK = "ad_impression", "ad_click"
SKETCH_SIZE = 14  # 2^14 entries: sets up to that size are exact, larger ones within about 1%


# --- Credit by removal -----------------------------------------------------------------

def click_moves(events: DataFrame) -> DataFrame:
    """How often users went from one campaign's ad straight to another's, or to a purchase.

    Clicks in a row form a path. ``from_campaign`` is null where a path starts,
    ``to_campaign`` where it ends in a purchase. Events are ordered by ts, clicks first.
    """
    steps = events.filter(F.col("event_type").isin(CLICK, PURCHASE)).select(
        "user_id", "ts", (F.col("event_type") == PURCHASE).alias("bought"), "event_id", "campaign_id")
    followed = with_neighbor(steps, ["user_id"], ["ts", "bought", "event_id"], ["bought", "campaign_id"], direction="prev", prefix="from_")
    after_click = F.coalesce(~F.col("from_bought"), F.lit(False))
    return (followed.filter(~F.col("bought") | after_click)
            .groupBy(F.when(after_click, F.col("from_campaign_id")).alias("from_campaign"),
                     F.when(~F.col("bought"), F.col("campaign_id")).alias("to_campaign")).agg(F.count("*").alias("moves")))


def removal_effects(moves: list[tuple[str | None, str | None, int]]) -> list[tuple[str, float, float]]:
    """campaign_id, removal_effect and credit from the rows of click_moves.

    Paths are a Markov chain that ends in a purchase or in nothing. Without a campaign,
    the purchases are lost of all paths that ever come to it: the chance to come to it
    times the chance to buy from there.
    """
    campaigns = sorted({to for _, to, _ in moves if to is not None})
    at = {campaign: i for i, campaign in enumerate(campaigns)}
    between, start, buy = np.zeros((len(at), len(at))), np.zeros(len(at)), np.zeros(len(at))
    for source, target, n in moves:
        if source is None:
            start[at[target]] = n
        elif target is None:
            buy[at[source]] = n
        else:
            between[at[source], at[target]] = n
    purchases = buy.sum()
    if not purchases:
        return [(campaign, 0.0, 0.0) for campaign in campaigns]
    clicks = start + between.sum(axis=0)  # every click leads on once
    visits = np.linalg.inv(np.eye(len(at)) - between / clicks[:, None])
    buys_from = visits @ (buy / clicks)
    comes_to = start / start.sum() @ visits / np.diag(visits)
    effect = comes_to * buys_from / (start / start.sum() @ buys_from)
    return [(c, float(e), float(e / effect.sum() * purchases)) for c, e in zip(campaigns, effect)]


def campaign_removal_credit(events: DataFrame) -> DataFrame:
    """Purchases shared among campaigns by how many would be lost without each of them.

    The chain between campaigns is solved as one matrix, so their number is limited to some thousands.
    """
    moves = [tuple(row) for row in click_moves(events).collect()]  # at most one row for each pair of campaigns
    return events.sparkSession.createDataFrame(removal_effects(moves), "campaign_id string, removal_effect double, credit double")


# --- Budget by the chance to be best ----------------------------------------------------

def chances_of_best(alpha: np.ndarray, beta: np.ndarray, all_alpha: np.ndarray, all_beta: np.ndarray, own: np.ndarray,
                    points: int = 2001) -> np.ndarray:
    """Chance that a beta-distributed rate is the highest of all, for the rates at places ``own`` of all.

    Integrates over log(x / (1 - x)), where every beta distribution is smooth.
    """
    def distribution(a: float, b: float) -> tuple[np.ndarray, np.ndarray]:
        spread = (1 / a + 1 / a ** 2 + 1 / b + 1 / b ** 2) ** 0.5  # no less than the standard deviation
        y = np.linspace(log(a / b) - 12 * spread, log(a / b) + 12 * spread, points)
        density = np.exp(lgamma(a + b) - lgamma(a) - lgamma(b) - a * np.logaddexp(0, -y) - b * np.logaddexp(0, y))
        below = np.concatenate([[0.0], np.cumsum((density[1:] + density[:-1]) / 2)])
        return y, below / below[-1]

    others = [distribution(a, b) for a, b in zip(all_alpha, all_beta)]
    found = []
    for i in own:
        y, below = others[i]
        middle = (y[1:] + y[:-1]) / 2
        highest = np.ones(points - 1)
        for j, (other_y, other_below) in enumerate(others):
            if j != i:
                highest *= np.interp(middle, other_y, other_below)
        found.append(float(np.diff(below) @ highest))
    return np.array(found)


def budget_by_chance_of_best(events: DataFrame, total: float = 1_000_000.0, prior: float = 100) -> DataFrame:
    """Split ``total`` by each campaign's chance to have the highest true purchase rate among clicked journeys.

    A campaign's rate follows a beta distribution that starts with ``prior`` journeys at
    the common rate, so a few lucky clicks do not attract the budget.
    """
    counts = (journeys(events).filter("campaign_id IS NOT NULL AND has_2").groupBy("campaign_id")
              .agg(F.count("*").alias("clicked"), F.count_if("purchased").alias("bought")))
    rows = counts.orderBy("campaign_id").collect()  # one row per campaign
    clicked, bought = (np.array([r[c] for r in rows], dtype=float) for c in ("clicked", "bought"))
    common = bought.sum() / clicked.sum() if rows else 0.0
    alpha, beta = bought + prior * common, clicked - bought + prior * (1 - common)
    if 0 < common < 1:
        # The work grows with the square of the number of campaigns, so Spark shares it out.
        places = events.sparkSession.createDataFrame([(i,) for i in range(len(rows))], "place int")

        def run(batches):
            for batch in batches:
                own = batch["place"].to_numpy()
                yield pd.DataFrame({"place": own, "share": chances_of_best(alpha[own], beta[own], alpha, beta, own)})

        share = np.array([r["share"] for r in places.mapInPandas(run, "place int, share double").orderBy("place").collect()])
        rate = alpha / (alpha + beta)
    else:
        rate, share = np.full(len(rows), common), np.ones(len(rows))
    share = share / share.sum() if rows else share
    return events.sparkSession.createDataFrame(
        [(r["campaign_id"], r["clicked"], r["bought"], float(x), float(s), float(s * total)) for r, x, s in zip(rows, rate, share)],
        "campaign_id string, clicked long, bought long, rate double, share double, budget double")


# --- Sudden drops ------------------------------------------------------------------------

def ad_views(events: DataFrame) -> DataFrame:
    """Each journey's first view of a campaign's ad (seen_at) and whether it clicked it."""
    return (events.filter(F.col("event_type").isin(IMPRESSION, CLICK) & F.col("campaign_id").isNotNull())
            .groupBy("tracking_id", "campaign_id")
            .agg(F.min(F.when(F.col("event_type") == IMPRESSION, F.col("ts"))).alias("seen_at"),
                 F.bool_or(F.col("event_type") == CLICK).alias("clicked")).filter("seen_at IS NOT NULL"))


def stored_ad_events(event_log: DataFrame) -> DataFrame:
    """Ad events of the event table that belong to a journey. Their times do not matter here and are all equal."""
    return event_log.filter(F.col("event_type").isin(IMPRESSION, CLICK) & (F.col("tracking_id") != "")).select(
        "tracking_id", "event_type", F.timestamp_micros(F.lit(0)).alias("ts"),
        J.path_text(J.parse(F.col("event_data")), "$.campaign_id").alias("campaign_id"))


def campaign_click_drops(events: DataFrame, history: DataFrame, drop: float = 0.5, limit: float = 10) -> DataFrame:
    """Hours in which enough evidence has gathered that a campaign's click rate fell by ``drop``.

    Every hour adds the log-likelihood ratio of the lower rate against the usual one,
    which is taken from ``history``. The sum never falls below 0 and starts again after
    an alert, when it has reached ``limit``. Both inputs have tracking_id, campaign_id,
    event_type and ts. A campaign has one row an hour, so its hours are folded in order.
    """
    usual = (ad_views(history).groupBy("campaign_id").agg((F.count_if("clicked") / F.count("*")).alias("usual_rate"))
             .filter("usual_rate > 0 AND usual_rate < 1"))
    hourly = (ad_views(events.filter("tracking_id IS NOT NULL"))
              .groupBy("campaign_id", floor_to(F.col("seen_at"), MICROS["hour"]).alias("hour_start"))
              .agg(F.count("*").alias("views"), F.count_if("clicked").alias("clicked")))
    per_campaign = hourly.groupBy("campaign_id").agg(F.sort_array(F.collect_list(F.struct("hour_start", "views", "clicked"))).alias("hours"))
    rate = F.col("usual_rate")
    if_missed = F.log((1 - rate * (1 - drop)) / (1 - rate))
    alert = "struct<hour_start:timestamp,since:timestamp,views:bigint,clicked:bigint,score:double>"
    begin = F.struct(F.lit(0.0).alias("score"), F.lit(None).cast("timestamp").alias("since"), F.lit(0).cast("long").alias("views"),
                     F.lit(0).cast("long").alias("clicked"), F.array().cast(f"array<{alert}>").alias("alerts"))

    def add(state: Column, hour: Column) -> Column:
        anew = state["score"] == 0
        evidence = hour["clicked"] * F.log(F.lit(1.0 - drop)) + (hour["views"] - hour["clicked"]) * if_missed
        score = F.greatest(F.lit(0.0), state["score"] + evidence)
        since = F.when(anew, hour["hour_start"]).otherwise(state["since"])
        views, clicked = (F.when(anew, hour[c]).otherwise(state[c] + hour[c]) for c in ("views", "clicked"))
        found = F.struct(hour["hour_start"].alias("hour_start"), since.alias("since"), views.alias("views"), clicked.alias("clicked"),
                         score.alias("score"))
        return F.struct(F.when(score >= limit, 0.0).otherwise(score).alias("score"), since.alias("since"), views.alias("views"),
                        clicked.alias("clicked"),
                        F.when(score >= limit, F.concat(state["alerts"], F.array(found))).otherwise(state["alerts"]).alias("alerts"))

    folded = per_campaign.join(usual, "campaign_id").select("campaign_id", "usual_rate", F.aggregate("hours", begin, add)["alerts"].alias("alerts"))
    return folded.select("campaign_id", "usual_rate", F.inline("alerts")).select(
        "campaign_id", "hour_start", "since", "views", "clicked", "usual_rate", "score")


def click_drop_messages(drops: DataFrame) -> DataFrame:
    """One ``(key, value)`` alert message per drop, keyed by campaign."""
    return drops.select(F.col("campaign_id").alias("key"), F.to_json(F.struct(*drops.columns)).alias("value"))


# --- Reach of any period -------------------------------------------------------------------

def hourly_users(events: DataFrame) -> DataFrame:
    """Sketches of the users that met each campaign in each UTC hour; those without a campaign are of buyers."""
    return (events.filter((F.col("event_type") == PURCHASE) | F.col("campaign_id").isNotNull())
            .groupBy(floor_to(F.col("ts"), MICROS["hour"]).alias("hour_start"), "campaign_id")
            .agg(F.theta_sketch_agg("user_id", SKETCH_SIZE).alias("users")))


def add_hourly_users(events: DataFrame, path: str) -> None:
    """Append the sketches of new events to the table at ``path``. Events that are added twice count once."""
    hourly_users(events).write.mode("append").parquet(path)


def campaign_reach(hourly: DataFrame, periods: list[tuple]) -> DataFrame:
    """Estimated distinct users that each campaign reached in each period, and how many of them bought in it.

    ``periods`` are (start, end) in whole UTC hours, the end left out. They may overlap.
    """
    spans = F.array(*(F.struct(instant(start).alias("period_start"), instant(end).alias("period_end")) for start, end in periods))
    inside = F.filter(spans, lambda p: (p["period_start"] <= F.col("hour_start")) & (F.col("hour_start") < p["period_end"]))
    merged = (hourly.select("campaign_id", "users", F.inline(inside)).groupBy("period_start", "period_end", "campaign_id")
              .agg(F.theta_union_agg("users", SKETCH_SIZE).alias("users")))
    bought = merged.filter("campaign_id IS NULL").select("period_start", "period_end", F.col("users").alias("_buyers"))
    both = F.theta_sketch_estimate(F.theta_intersection("users", "_buyers"))
    return (merged.filter("campaign_id IS NOT NULL").join(bought, ["period_start", "period_end"], "left")
            .select("period_start", "period_end", "campaign_id", F.theta_sketch_estimate("users").alias("reached"),
                    F.when(F.col("_buyers").isNull(), F.lit(0).cast("long")).otherwise(both).alias("buyers")))
