"""User profiles, event enrichment and fraud-velocity rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.time import MICROS, parse_instant, to_micros
from eventflow.operators.components import components
from eventflow.operators.sequence import with_running_totals, with_trailing_count
from eventflow.schemas import FUNNEL_STEPS

PROFILE_COLUMNS = ("user_id", "email", "country_code", "city", "ip_address", "signup_ts", "updated_at")


def current_profiles(profiles: DataFrame) -> DataFrame:
    """One row per user: the version with the greatest updated_at, copied unchanged.

    Rows equal in (user_id, updated_at) are copies, so taking any is exact; the
    ``max_by`` aggregate combines map-side before the shuffle on user_id.
    """
    row = F.struct(*[F.col(c) for c in PROFILE_COLUMNS if c != "user_id"])
    return (profiles.groupBy("user_id").agg(F.max_by(row, F.col("updated_at")).alias("p"))
            .select("user_id", *[f"p.{c}" for c in PROFILE_COLUMNS if c != "user_id"]))


def merge_profiles(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert a later export into the current table: a user's row is replaced only by a
    row with a greater updated_at."""
    return current_profiles(current.select(*PROFILE_COLUMNS).unionByName(updates.select(*PROFILE_COLUMNS)))


def write_profile_table(current: DataFrame, updates: DataFrame, path: str) -> None:
    """Write the merged profile table (one row per user) to ``path``.

    Parquet files cannot be updated in place, so a merge writes a new table
    version; readers switch to the new path once it is complete.
    """
    merge_profiles(current, updates).repartition("user_id").write.mode("errorifexists").parquet(path)


def enrich_events(events: DataFrame, profiles: DataFrame,
                  columns=("country_code", "city", "ip_address")) -> DataFrame:
    """Events with their user's current location and address (NULL without a profile).

    A left equi-join on user_id; adaptive execution broadcasts the profile side only
    when its measured size is under the broadcast threshold and otherwise splits
    skewed user partitions of the event side. Works on a streaming ``events`` too
    (stream-static join).
    """
    latest = current_profiles(profiles).select("user_id", *columns)
    return events.join(latest, "user_id", "left")


def events_with_past_profile(events: DataFrame, profiles: DataFrame,
                             columns=("country_code", "city", "ip_address")) -> DataFrame:
    """Events with the ``columns`` of the profile version that held at their time, and its start as profile_at.

    A version holds from its updated_at until the user's next one. Versions and events
    of a user lie on one time line, and a running maximum carries the latest version
    along it, so no event is paired with all versions and very active users are split.
    """
    version = F.struct(F.col("updated_at"), *columns)
    line = events.withColumn("_is_event", F.lit(1)).unionByName(
        profiles.select("user_id", F.col("updated_at").alias("ts"), F.lit(0).alias("_is_event"), version.alias("_version")),
        allowMissingColumns=True)
    # A version that begins at the time of an event holds for it.
    carried = with_running_totals(line, ["user_id"], ["ts", "_is_event", "event_id"], sums={}, maxes={"_held": F.col("_version")})
    return carried.filter("_is_event = 1").select(*events.columns, *(F.col(f"_held.{c}") for c in columns),
                                                 F.col("_held.updated_at").alias("profile_at"))


def trailing_event_counts(events: DataFrame, event_type: str, key: str, within) -> DataFrame:
    """Events of ``event_type`` with the number of same-type events of the same ``key``
    in the trailing window [ts - within, ts]."""
    picked = events.filter((F.col("event_type") == event_type) & F.col(key).isNotNull())
    return with_trailing_count(picked, [key], to_micros(within), name="count")


def cart_velocity(events: DataFrame, n: int = 10, within="5 seconds") -> DataFrame:
    """Cart adds whose user made at least ``n`` cart adds in the trailing window ending at them."""
    counted = trailing_event_counts(events, "add_to_cart", "user_id", within)
    return counted.filter(F.col("count") >= n).select("event_id", "user_id", "ts", "count")


def purchase_velocity(events: DataFrame, n: int = 50, within="10 seconds") -> DataFrame:
    """Purchases whose user made at least ``n`` purchases in the trailing window ending at them."""
    counted = trailing_event_counts(events, "purchase", "user_id", within)
    return counted.filter(F.col("count") >= n).select("event_id", "user_id", "ts", "count")


def ip_purchase_velocity(events: DataFrame, profiles: DataFrame, n: int = 50, within="10 seconds") -> DataFrame:
    """Purchases from an IP address (the user's profile address) that saw at least ``n``
    purchases, across users, in the trailing window ending at them."""
    purchases = enrich_events(events.filter(F.col("event_type") == "purchase"), profiles, ("ip_address",))
    counted = trailing_event_counts(purchases, "purchase", "ip_address", within)
    return counted.filter(F.col("count") >= n).select("event_id", "ip_address", "user_id", "ts", "count")


def past_behavior(events: DataFrame) -> DataFrame:
    """Every event with the user's earlier purchase count and last purchase time."""
    is_purchase = F.col("event_type") == "purchase"
    base = events.select("event_id", "user_id", "event_type", "ts")
    return with_running_totals(
        base, ["user_id"], ["ts", "event_id"],
        sums={"prior_purchases": is_purchase.cast("long")},
        maxes={"last_purchase_at": F.when(is_purchase, F.col("ts"))})


def fraud_review_queue(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per flagged user: flagged cart adds and purchases, first and last flag time, country and IP."""
    flagged = (cart_velocity(events).select("user_id", "ts", F.lit(1).alias("_cart"), F.lit(0).alias("_buy"))
               .unionByName(purchase_velocity(events).select("user_id", "ts", F.lit(0).alias("_cart"),
                                                             F.lit(1).alias("_buy"))))
    per_user = flagged.groupBy("user_id").agg(
        F.sum("_cart").cast("long").alias("flagged_cart_adds"),
        F.sum("_buy").cast("long").alias("flagged_purchases"),
        F.min("ts").alias("first_flagged_at"), F.max("ts").alias("last_flagged_at"))
    return enrich_events(per_user, profiles, ("country_code", "ip_address"))


def linked_accounts(profiles: DataFrame) -> DataFrame:
    """Users tied together by a shared IP address or email in any version of their profiles.

    Emails are compared without outer spaces and letter case; blank values link nobody.
    Returns every user of a group of two or more with group_id, its least user_id, and
    its number of members. All users of a value are linked to the least of them, so a
    value shared by many users gives one link each.
    """
    values = F.array(F.struct(F.lit("ip").alias("kind"), F.col("ip_address").alias("value")),
                     F.struct(F.lit("email").alias("kind"), F.lower(F.trim("email")).alias("value")))
    held = (profiles.select("user_id", F.inline(values)).filter("user_id IS NOT NULL AND trim(value) <> ''").distinct())
    least = held.groupBy("kind", "value").agg(F.min("user_id").alias("least"))
    links = held.join(least, ["kind", "value"]).filter("user_id <> least")
    groups = components(links.select(F.col("user_id").alias("a"), F.col("least").alias("b")))
    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    return groups.join(sizes, "component").select(F.col("node").alias("user_id"), F.col("component").alias("group_id"), "members")


def stored_activity(event_log: DataFrame) -> DataFrame:
    """User and time of stored events with a known user (not 0), a funnel type and a valid timestamp."""
    known = event_log.filter((F.col("user_id") != 0) & F.col("event_type").isin(*FUNNEL_STEPS))
    return known.select("user_id", parse_instant(F.col("timestamp")).alias("ts")).filter(F.col("ts").isNotNull())


def weekly_retention(activity: DataFrame) -> DataFrame:
    """How many users of each starting week are active in it and in later weeks.

    ``activity`` has user_id and ts, repeats allowed. Weeks begin on Monday, 00:00 UTC.
    Returns cohort_week, week (weeks since then), users, active and share. One shuffle by
    user holds each user's weeks; what follows has a row for each pair of weeks.
    """
    # Day 0 is a Thursday, so Mondays are three days before multiples of seven.
    week = F.floor((F.unix_micros("ts") + F.lit(3 * MICROS["day"])) / F.lit(7 * MICROS["day"]))
    users = activity.groupBy("user_id").agg(F.collect_set(week).alias("weeks")).withColumn("first", F.array_min("weeks"))
    active = (users.select("first", F.explode("weeks").alias("seen"))
              .groupBy("first", (F.col("seen") - F.col("first")).cast("int").alias("week")).agg(F.count("*").alias("active")))
    cohort = F.max(F.when(F.col("week") == 0, F.col("active"))).over(Window.partitionBy("first"))
    return (active.withColumn("users", cohort)
            .select(F.date_from_unix_date((F.col("first") * 7 - 3).cast("int")).alias("cohort_week"), "week", "users", "active",
                    (F.col("active") / F.col("users")).alias("share")))
