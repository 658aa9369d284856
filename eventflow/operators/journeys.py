"""Journey-level analyses: funnels, attribution, abandonment and paths.

A journey is all events sharing a non-NULL ``tracking_id``. Every per-journey
figure is an aggregate that Spark combines map-side (``min_by``, ``bool_or``,
``count_if``), so one large journey or campaign never has to fit one task.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.steps import first_by_time, reached, reached_flags, six_step_rows, step_number
from eventflow.functions.time import utc_date
from eventflow.operators.sequence import with_neighbor
from eventflow.schemas import FUNNEL_STEPS

ADD = "add_to_cart"
PURCHASE = "purchase"


def journey_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("tracking_id").isNotNull())


def journeys(events: DataFrame) -> DataFrame:
    """One row per journey with its user, span, size, furthest step, campaign and flags."""
    t = F.col("event_type")
    return (journey_events(events).groupBy("tracking_id").agg(
        first_by_time(F.col("user_id")).alias("user_id"),
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.max(step_number(t)).alias("max_step"),
        first_by_time(F.col("campaign_id"), F.col("campaign_id").isNotNull()).alias("campaign_id"),
        first_by_time(F.col("ad_platform"), F.col("ad_platform").isNotNull()).alias("ad_platform"),
        first_by_time(F.col("device"), (t == "ad_impression") & F.col("device").isNotNull()).alias("device"),
        F.coalesce(F.bool_or(t == PURCHASE), F.lit(False)).alias("purchased"),
        F.count_if(t == ADD).alias("adds"),
        F.count_if(t == "ad_click").alias("clicks"),
        F.count_if(t == PURCHASE).alias("purchases"),
        F.max(F.when(t == ADD, F.col("ts"))).alias("last_add_at"),
        *reached_flags(),
    ))


def journey_summary(events: DataFrame) -> DataFrame:
    return journeys(events).select("tracking_id", "user_id", "started_at", "ended_at", "events",
                                   F.col("max_step").cast("int").alias("max_step"), "campaign_id", "purchased")


def _funnel_rows(grouped_counts: DataFrame, group_cols, count_name: str) -> DataFrame:
    rows = grouped_counts.select(*group_cols, "_c1", F.explode(six_step_rows(
        {i: F.col(f"_c{i}") for i in range(1, 7)})).alias("_r"))
    return rows.select(*group_cols, F.col("_r.step").alias("step"), F.col("_r.event_type").alias("event_type"),
                       F.col("_r.n").alias(count_name), "_c1")


def funnel_conversion(events: DataFrame, unit: str = "tracking_id") -> DataFrame:
    """Units reaching each of the six steps with step-to-step conversion and drop-off.

    Exactly six rows. Per-unit step flags are combined map-side, then one global
    aggregate counts units per step.
    """
    per_unit = events.filter(F.col(unit).isNotNull()).groupBy(unit).agg(*reached_flags())
    counts = per_unit.agg(*[F.count_if(reached(i)).alias(f"_c{i}") for i in range(1, 7)])
    prev = {i: F.col(f"_c{i - 1}") if i > 1 else None for i in range(1, 7)}
    rows = counts.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(name).alias("event_type"), F.col(f"_c{i}").alias("units"),
                 (F.lit(1.0) if i == 1 else F.try_divide(F.col(f"_c{i}").cast("double"), prev[i])).alias("conversion"),
                 F.try_divide(F.col(f"_c{i}").cast("double"), F.col("_c1")).alias("from_start"))
        for i, name in enumerate(FUNNEL_STEPS, start=1)])).alias("r"))
    return rows.select("r.step", "r.event_type", "r.units", "r.conversion",
                       (F.lit(1.0) - F.col("r.conversion")).alias("drop_off"), "r.from_start")


def funnel_by_segment(events: DataFrame) -> DataFrame:
    """Journeys reaching each step per (ad_platform, device) of the journey."""
    j = journeys(events)
    counts = j.groupBy("ad_platform", "device").agg(*[F.count_if(reached(i)).alias(f"_c{i}") for i in range(1, 7)])
    rows = _funnel_rows(counts, ["ad_platform", "device"], "journeys")
    return rows.select("ad_platform", "device", F.col("step").cast("int").alias("step"), "journeys",
                       F.try_divide(F.col("journeys").cast("double"), F.col("_c1")).alias("from_start"))


def envelope_funnel(envelopes: DataFrame) -> DataFrame:
    """Journey funnel over stored envelopes (tracking_id '' means no journey)."""
    distinct = envelopes.dropDuplicates(["event_id"])
    per_journey = (distinct.filter((F.col("tracking_id") != "") & F.col("event_type").isin(*FUNNEL_STEPS))
                   .groupBy("tracking_id").agg(*reached_flags()))
    counts = per_journey.agg(*[F.count_if(reached(i)).alias(f"_c{i}") for i in range(1, 7)])
    rows = _funnel_rows(counts, [], "journeys")
    return rows.select(F.col("step").cast("int").alias("step"), "event_type", "journeys",
                       F.try_divide(F.col("journeys").cast("double"), F.col("_c1")).alias("from_start"))


def dropoff_alerts(events: DataFrame, below: float = 0.20) -> DataFrame:
    """Campaigns whose click-to-cart conversion among journeys is strictly below ``below``."""
    j = journeys(events).filter(F.col("campaign_id").isNotNull())
    per = j.groupBy("campaign_id").agg(F.count_if(F.col("has_2")).alias("clicked"),
                                      F.count_if(F.col("has_2") & F.col("has_4")).alias("carted"))
    return (per.filter(F.col("clicked") > 0)
            .withColumn("rate", F.col("carted") / F.col("clicked"))
            .filter(F.col("rate") < F.lit(below)))


def abandoned_products(events: DataFrame) -> DataFrame:
    """Per product, the number of journeys that carted it and bought nothing."""
    adds = journey_events(events).filter(F.col("event_type") == ADD).select("tracking_id", "product_id")
    bought = journey_events(events).filter(F.col("event_type") == PURCHASE).select("tracking_id")
    pairs = adds.join(bought, "tracking_id", "left_anti").dropDuplicates(["product_id", "tracking_id"])
    return pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("journeys"))


def top_abandoned_products(events: DataFrame, k: int = 10) -> DataFrame:
    """The k products abandoned in most journeys (ties by product id)."""
    top = abandoned_products(events).orderBy(F.col("journeys").desc(), F.col("product_id").asc()).limit(k)
    w = Window.orderBy(F.col("journeys").desc(), F.col("product_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "product_id", "journeys")


def frequent_abandoners(events: DataFrame, min_journeys: int = 3) -> DataFrame:
    """Users with at least ``min_journeys`` journeys that carted and never purchased."""
    j = journeys(events).filter((F.col("adds") > 0) & ~F.col("purchased"))
    return (j.groupBy("user_id").agg(F.count(F.lit(1)).alias("abandoned_journeys"),
                                     F.max("last_add_at").alias("last_abandoned_at"))
            .filter(F.col("abandoned_journeys") >= min_journeys))


def cart_reminders(events: DataFrame, min_adds: int = 3) -> DataFrame:
    """Journeys with at least ``min_adds`` cart adds and no purchase."""
    return (journeys(events).filter((F.col("adds") >= min_adds) & ~F.col("purchased"))
            .select("tracking_id", "user_id", "adds", "last_add_at"))


def campaign_conversion(events: DataFrame) -> DataFrame:
    """Clicks, purchases and purchases per click of journeys attributed to each campaign."""
    j = journeys(events).filter(F.col("campaign_id").isNotNull())
    per = j.groupBy("campaign_id").agg(F.sum("clicks").alias("clicks"), F.sum("purchases").alias("purchases"))
    return per.withColumn("rate", F.try_divide(F.col("purchases").cast("double"), F.col("clicks")))


def reallocate_budget(conversion: DataFrame, total: float = 1_000_000.0) -> DataFrame:
    """Rank campaigns by rate and split ``total`` in proportion to it.

    Works on the per-campaign table, whose size is the number of campaigns, not of
    events, so one window over all of it is cheap.
    """
    rated = conversion.filter(F.col("rate").isNotNull()).select("campaign_id", "rate")
    everything = Window.partitionBy()
    ranked = rated.select(
        "campaign_id", "rate",
        F.dense_rank().over(Window.orderBy(F.col("rate").desc())).alias("rank"),
        F.try_divide(F.col("rate"), F.sum("rate").over(everything)).alias("share"))
    return ranked.withColumn("budget", F.lit(float(total)) * F.col("share"))


def drop_bounced_journeys(events: DataFrame, min_events: int = 2) -> DataFrame:
    """Events of journeys with at least ``min_events`` events; events without a journey stay."""
    sizes = (journey_events(events).groupBy("tracking_id").agg(F.count(F.lit(1)).alias("_n"))
             .filter(F.col("_n") >= min_events).select("tracking_id"))
    cols = ["event_id", "tracking_id", "user_id", "event_type", "ts"]
    kept = journey_events(events).join(sizes, "tracking_id", "left_semi").select(*cols)
    return kept.unionByName(events.filter(F.col("tracking_id").isNull()).select(*cols))


def journey_paths(events: DataFrame) -> DataFrame:
    """Each journey's sequence of event types with repeats collapsed, e.g. 'ad_impression>ad_click'."""
    seq = with_neighbor(journey_events(events).select("tracking_id", "ts", "event_id", "event_type"),
                        ["tracking_id"], ["ts", "event_id"], ["event_type"], direction="prev", prefix="prev_")
    starts = seq.filter(F.col("prev_event_type").isNull() | (F.col("prev_event_type") != F.col("event_type")))
    ordered = F.array_sort(F.collect_list(F.struct("ts", "event_id", "event_type")))
    per = starts.groupBy("tracking_id").agg(ordered.alias("_runs"))
    return per.select("tracking_id", F.array_join(F.col("_runs.event_type"), ">").alias("path"))


def journey_path_counts(events: DataFrame) -> DataFrame:
    """Journeys of each path. A path names every type its journeys have, so it tells whether they bought."""
    bought = F.array_contains(F.split("path", ">"), PURCHASE)
    return (journey_paths(events).groupBy("path").agg(F.count(F.lit(1)).alias("journeys"))
            .select("path", "journeys", F.when(bought, F.col("journeys")).otherwise(0).alias("purchased")))


def journey_campaigns(events: DataFrame) -> DataFrame:
    """tracking_id and _campaign of every journey that has a campaign: that of its earliest event with one.

    The table grows with the events, so joins with it sort both sides and never broadcast one.
    """
    return (journey_events(events).groupBy("tracking_id")
            .agg(first_by_time(F.col("campaign_id"), F.col("campaign_id").isNotNull()).alias("_campaign"))
            .filter(F.col("_campaign").isNotNull()).hint("merge"))


def attributed_events(events: DataFrame) -> DataFrame:
    """Journey events with the campaign their journey is attributed to (journeys without one dropped)."""
    return journey_events(events).join(journey_campaigns(events), "tracking_id")


def estimated_users(relative_sd: float = 0.01) -> Column:
    """Estimated distinct users of a group, from a sketch that takes little room while the group has few."""
    return F.hll_sketch_estimate(F.hll_sketch_agg("user_id", ceil(2 * log2(1.04 / relative_sd))))


def daily_campaign_report(events: DataFrame, approximate_users: bool = False) -> DataFrame:
    """Per UTC day and attributed campaign: events per step, distinct users and click-through rate."""
    t = F.col("event_type")
    users = (estimated_users() if approximate_users else F.count_distinct("user_id"))
    per = (attributed_events(events)
           .groupBy(utc_date(F.col("ts")).alias("day"), F.col("_campaign").alias("campaign_id"))
           .agg(*[F.count_if(t == name).alias(alias) for name, alias in zip(
               FUNNEL_STEPS, ("impressions", "clicks", "landing_views", "cart_adds", "checkouts", "purchases"))],
                users.alias("users")))
    return per.withColumn("ctr", F.try_divide(F.col("clicks").cast("double"), F.col("impressions")))


def approx_daily_unique_users(events: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct users per UTC day and attributed campaign (HyperLogLog sketches)."""
    return (attributed_events(events)
            .groupBy(utc_date(F.col("ts")).alias("day"), F.col("_campaign").alias("campaign_id"))
            .agg(estimated_users(relative_sd).alias("users_estimate")))


def user_lifetime_summary(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id").agg(
        F.count_distinct("tracking_id").alias("journeys"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == PURCHASE).alias("purchases"),
        F.count_distinct("campaign_id").alias("campaigns"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"))


def top_carted_products(events: DataFrame, k: int = 20) -> DataFrame:
    """The k products added to carts most often.

    Per-product counts combine map-side and the product dimension is small, so the
    counts are exact; the top-k is taken per partition and merged.
    """
    counts = (events.filter(F.col("event_type") == ADD).groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("adds_estimate")))
    return counts.orderBy(F.col("adds_estimate").desc(), F.col("product_id").asc()).limit(k)


def reminder_messages(reminders: DataFrame) -> DataFrame:
    """One ``(key, value)`` reminder message per journey, keyed by user."""
    return reminders.select(F.col("user_id").cast("string").alias("key"),
                            F.to_json(F.struct("tracking_id", "user_id", "adds", "last_add_at")).alias("value"))


def dropoff_messages(alerts: DataFrame) -> DataFrame:
    """One ``(key, value)`` alert message per campaign, keyed by campaign."""
    return alerts.select(F.col("campaign_id").alias("key"),
                         F.to_json(F.struct("campaign_id", "clicked", "carted", "rate")).alias("value"))
