"""Stored weather-service replies: active alerts and grid-point forecasts.

Each reply body is parsed once into a VARIANT; arrays are exploded with their
position so every output row can be traced to one element of one reply. Replies
that are NULL, not JSON or lack the array give no rows and never fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions import json as J
from eventflow.functions.time import utc_date
from eventflow.operators.sequence import with_neighbor

ALERT_PROPERTIES = (("alert_id", "id"), ("event", "event"), ("severity", "severity"),
                    ("area_desc", "areaDesc"), ("headline", "headline"), ("description", "description"))


def alert_features(responses: DataFrame) -> DataFrame:
    """One row per element of ``features`` with its position and properties."""
    body = J.parse(F.col("body"))
    features = F.try_variant_get(body, "$.features", "array<variant>")
    exploded = responses.select("response_id", "fetched_at", F.posexplode(features).alias("position", "_f"))
    props = [F.try_variant_get(F.col("_f"), f"$.properties.{key}", "string").alias(name)
             for name, key in ALERT_PROPERTIES]
    return exploded.select("response_id", "fetched_at", F.col("position").cast("int"), *props)


def alert_feed(responses: DataFrame, kinds) -> DataFrame:
    """Alert rows whose event is one of ``kinds`` (exact names); repeats stay."""
    return (alert_features(responses).filter(F.col("event").isin(*kinds))
            .select("response_id", "fetched_at", "position", "alert_id", "event", "severity", "area_desc",
                    "headline", "description"))


def alert_messages(feed: DataFrame) -> DataFrame:
    """``(key, value)`` messages for the weather-alerts topic: the alert id and its properties as JSON."""
    props = F.struct(F.col("alert_id").alias("id"), "event", "severity", F.col("area_desc").alias("areaDesc"),
                     "headline", "description")
    return feed.select(F.col("alert_id").alias("key"), F.to_json(props).alias("value"))


def distinct_alerts(responses: DataFrame) -> DataFrame:
    """One row per alert id: first and last seen, number of polls and its latest content."""
    rows = alert_features(responses).filter(F.col("alert_id").isNotNull())
    latest = F.max_by(F.struct("event", "severity", "area_desc", "headline"),
                      F.struct("fetched_at", "response_id", (-F.col("position")).alias("p")))
    return (rows.groupBy("alert_id").agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        F.count_distinct("response_id").alias("polls"), latest.alias("l"))
        .select("alert_id", "first_seen", "last_seen", "polls", "l.event", "l.severity", "l.area_desc",
                "l.headline"))


def alert_counts_by_event(responses: DataFrame) -> DataFrame:
    """New alerts per UTC day of first sighting and kind."""
    return (distinct_alerts(responses).groupBy(utc_date(F.col("first_seen")).alias("day"), "event")
            .agg(F.count(F.lit(1)).alias("alerts")))


def _periods(responses: DataFrame) -> DataFrame:
    body = J.parse(F.col("body"))
    return responses.withColumn("_periods", F.try_variant_get(body, "$.properties.periods", "array<variant>"))


def forecast_periods(responses: DataFrame) -> DataFrame:
    """One row per forecast period with its name and detailed text."""
    exploded = _periods(responses).select("response_id", "fetched_at", "office", "grid_x", "grid_y",
                                          F.posexplode("_periods").alias("position", "_p"))
    return exploded.select("response_id", "fetched_at", "office", "grid_x", "grid_y",
                           F.col("position").cast("int"),
                           F.try_variant_get(F.col("_p"), "$.name", "string").alias("name"),
                           F.try_variant_get(F.col("_p"), "$.detailedForecast", "string")
                           .alias("detailed_forecast"))


def latest_forecasts(responses: DataFrame) -> DataFrame:
    """Per grid point, the newest reply with at least one period, its size and first period."""
    usable = _periods(responses).filter(F.size("_periods") > 0)
    first = F.col("_periods")[0]
    row = F.struct("response_id", "fetched_at", F.size("_periods").alias("periods"),
                   F.try_variant_get(first, "$.name", "string").alias("first_name"),
                   F.try_variant_get(first, "$.detailedForecast", "string").alias("first_detailed_forecast"))
    return (usable.groupBy("office", "grid_x", "grid_y")
            .agg(F.max_by(row, F.struct("fetched_at", "response_id")).alias("r"))
            .select("office", "grid_x", "grid_y", "r.response_id", "r.fetched_at", "r.periods", "r.first_name",
                    "r.first_detailed_forecast"))


def alert_changes(responses: DataFrame) -> DataFrame:
    """When each alert started and ended, from one usable reply to the next.

    A reply is usable when its body holds a ``features`` array, which may be empty;
    others are skipped and end nothing. Each alert counts for its own reply and against
    the next one. Where both meet, the alert went on; a lone entry is a change.
    """
    features = F.try_variant_get(J.parse(F.col("body")), "$.features", "array<variant>")
    usable = responses.select("response_id", "fetched_at", features.alias("_features")).filter("_features IS NOT NULL")
    polls = usable.groupBy("response_id").agg(F.min("fetched_at").alias("fetched_at")).withColumn("_feed", F.lit(0))
    polls = with_neighbor(polls, ["_feed"], ["fetched_at", "response_id"], ["response_id", "fetched_at"], ts="fetched_at")

    found = usable.select("response_id", F.posexplode("_features").alias("_position", "_f"))
    copied = [F.try_variant_get(F.col("_f"), f"$.properties.{key}", "string").alias(name)
              for name, key in ALERT_PROPERTIES if name in ("event", "severity", "area_desc", "headline")]
    found = found.select("response_id", "_position", J.path_text(F.col("_f"), "$.properties.id").alias("alert_id"),
                         F.struct(*copied).alias("_p")).filter("alert_id IS NOT NULL")
    alerts = found.groupBy("response_id", "alert_id").agg(F.min_by("_p", "_position").alias("_p")).join(polls, "response_id")

    def entry(prefix: str, change: str) -> Column:
        return F.struct(F.col(f"{prefix}response_id").alias("response_id"), F.col(f"{prefix}fetched_at").alias("fetched_at"),
                        F.lit(change).alias("change"))

    entries = alerts.select("alert_id", "_p", F.inline(F.array(entry("", "started"), entry("next_", "ended"))))
    return (entries.filter("response_id IS NOT NULL").groupBy("response_id", "alert_id")
            .agg(F.count("*").alias("_n"), F.first("fetched_at").alias("fetched_at"), F.first("change").alias("change"),
                 F.first("_p").alias("_p"))
            .filter("_n = 1").select("response_id", "fetched_at", "alert_id", "change", "_p.*"))


def alert_change_messages(changes: DataFrame) -> DataFrame:
    """``(key, value)`` messages for the weather-alerts topic, one per change."""
    value = F.struct(F.col("alert_id").alias("id"), "change", F.col("fetched_at").alias("at"), "event", "severity",
                     F.col("area_desc").alias("areaDesc"), "headline")
    return changes.select(F.col("alert_id").alias("key"), F.to_json(value).alias("value"))
