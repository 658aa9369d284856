"""Profile, enrichment and fraud queries."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventflow.operators import customers as U
from eventflow.operators import patterns as P
from eventflow.operators.checkout import abandoned_checkouts
from eventflow.operators.validate import parse_events, valid_events
from eventflow.plans.reference_sql import with_events
from eventflow.session import new_work_dir
from eventflow.sources.tables import read_raw_events, read_table

_TIMES = ("user_id", "event_type", "ts")


def _events(spark, folder, columns=None, types=None):
    return valid_events(read_raw_events(spark, folder), columns, types)


def _profiles(spark, folder):
    return read_table(spark, folder, "user_profiles")


def current_user_profiles(spark, folder, stored: str | None = None, target: str | None = None):
    """Merge the exported profile versions into the table of current profiles, one row per user.

    The version with the greatest updated_at stays, be it from the export or from the
    table at ``stored``. The merged table is written to ``target``, by default a fresh
    folder under the checkpoint root, so readers of the old one are not disturbed.
    """
    versions = _profiles(spark, folder)
    if stored:
        versions = versions.unionByName(spark.read.schema(versions.schema).parquet(stored))
    target = target or new_work_dir(spark, "current-profiles")
    merged = U.current_profiles(versions)
    merged.write.parquet(target)
    return spark.read.schema(merged.schema).parquet(target)


def enrich_events(spark, folder):
    """Every distinct event with its user's country, city and IP address from the current profile."""
    return (U.enrich_events(_events(spark, folder), _profiles(spark, folder))
            .select("event_id", "user_id", "event_type", "ts", "country_code", "city", "ip_address"))


def events_with_past_profile(spark, folder):
    """Every distinct event with the location and address that its user's profile had at that time."""
    return U.events_with_past_profile(_events(spark, folder, _TIMES), _profiles(spark, folder))


def timed_behavior_patterns(spark, folder, steps=P.CART_LEFT, missing=P.NO_PURCHASE):
    """Users who clicked an ad, soon filled a cart and did not buy, or any other pattern with time limits."""
    types = {event_type for event_type, _ in (*steps, missing)}
    return P.timed_patterns(_events(spark, folder, _TIMES, types), steps, missing)


def weekly_user_retention(spark, folder):
    """How many users of each starting week come back later, over the stored history and the new events."""
    new = parse_events(read_raw_events(spark, folder)).select("user_id", "ts")
    return U.weekly_retention(U.stored_activity(read_table(spark, folder, "event_log")).unionByName(new))


def enriched_abandoned_alerts(spark, folder, timeout="30 seconds"):
    """Abandoned checkouts with a contact email (checkout's, else profile's) and location."""
    alerts = abandoned_checkouts(_events(spark, folder, types=("checkout_start", "purchase")), timeout=timeout)
    enriched = U.enrich_events(alerts.withColumnRenamed("email", "_checkout_email"), _profiles(spark, folder),
                               ("email", "country_code", "city"))
    return enriched.select("event_id", "user_id", "abandoned_at",
                           F.coalesce("_checkout_email", "email").alias("contact_email"), "country_code", "city")


def cart_velocity(spark, folder, n: int = 10, within="5 seconds"):
    """Cart adds whose user made at least ``n`` cart adds in the trailing ``within``."""
    return U.cart_velocity(_events(spark, folder, _TIMES, ("add_to_cart",)), n=n, within=within)


def purchase_velocity(spark, folder, n: int = 50, within="10 seconds"):
    """Purchases whose user made at least ``n`` purchases in the trailing ``within``."""
    return U.purchase_velocity(_events(spark, folder, _TIMES, ("purchase",)), n=n, within=within)


def ip_purchase_velocity(spark, folder, n: int = 50, within="10 seconds"):
    """Purchases from an IP address that saw at least ``n`` purchases in the trailing ``within``."""
    return U.ip_purchase_velocity(_events(spark, folder, _TIMES, ("purchase",)), _profiles(spark, folder), n=n, within=within)


def past_behavior(spark, folder):
    """Every event with the user's earlier purchase count and last purchase time."""
    return U.past_behavior(_events(spark, folder, _TIMES))


def fraud_review_queue(spark, folder):
    """Users flagged by the cart or purchase velocity rule, with counts, times, country and IP."""
    return U.fraud_review_queue(
        _events(spark, folder, _TIMES, ("add_to_cart", "purchase")), _profiles(spark, folder))


def linked_accounts(spark, folder):
    """Groups of users tied together by shared IP addresses or emails, over any number of links."""
    return U.linked_accounts(_profiles(spark, folder))


# --- DuckDB reference statements (test oracles) -------------------------------

_CURRENT = """
cur AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) AS rn FROM user_profiles)
  WHERE rn = 1)"""

CURRENT_USER_PROFILES_SQL = f"WITH {_CURRENT.strip()} SELECT * FROM cur"

ENRICH_EVENTS_SQL = with_events(f"""
WITH {_CURRENT}
SELECT v.event_id, v.user_id, v.event_type, v.ts, cur.country_code, cur.city, cur.ip_address
FROM valid v LEFT JOIN cur USING (user_id)""")

EVENTS_WITH_PAST_PROFILE_SQL = with_events("""
SELECT v.event_id, v.user_id, v.event_type, v.ts, p.country_code, p.city, p.ip_address, p.updated_at AS profile_at
FROM valid v ASOF LEFT JOIN (SELECT DISTINCT user_id, updated_at, country_code, city, ip_address FROM user_profiles) p
  ON v.user_id = p.user_id AND v.ts >= p.updated_at""")


def timed_patterns_sql(steps, missing) -> str:
    """Chains of (event type, seconds since the step before), joined step by step; ``missing`` in the same form."""
    chains = f"SELECT event_id, user_id, ts, ts AS started_at FROM valid WHERE event_type = '{steps[0][0]}'"
    for event_type, seconds in steps[1:]:
        chains = f"""
SELECT e.event_id, e.user_id, e.ts, max(c.started_at) AS started_at FROM valid e JOIN ({chains}) c
  ON e.user_id = c.user_id AND c.ts < e.ts AND c.ts >= e.ts - INTERVAL {seconds} SECOND
WHERE e.event_type = '{event_type}' GROUP BY ALL"""
    return with_events(f"""
SELECT * FROM ({chains}) c WHERE NOT EXISTS (
  SELECT 1 FROM valid n WHERE n.user_id = c.user_id AND n.event_type = '{missing[0]}' AND n.ts >= c.ts
    AND n.ts <= c.ts + INTERVAL {missing[1]} SECOND)""")


TIMED_BEHAVIOR_PATTERNS_SQL = timed_patterns_sql((("ad_click", None), ("add_to_cart", 600)), ("purchase", 3600))

WEEKLY_USER_RETENTION_SQL = with_events("""
WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', ts AT TIME ZONE 'UTC') AS DATE) AS week FROM (
    SELECT user_id, ts FROM valid
    UNION ALL
    SELECT user_id, try_cast(timestamp AS TIMESTAMPTZ) FROM event_log
    WHERE user_id <> 0
      AND event_type IN ('ad_impression', 'ad_click', 'landing_page_view', 'add_to_cart', 'checkout_start', 'purchase')
      AND regexp_full_match(timestamp, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})'))
  WHERE ts IS NOT NULL),
first AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS users FROM first GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INT) AS week, users, count(*) AS active, count(*) / users AS share
FROM active JOIN first USING (user_id) JOIN sizes USING (cohort_week) GROUP BY cohort_week, active.week, users""")

ENRICHED_ABANDONED_ALERTS_SQL = with_events(f"""
WITH {_CURRENT},
seq AS (
  SELECT *, lead(ts) OVER (PARTITION BY user_id ORDER BY ts,
             CASE WHEN event_type = 'checkout_start' THEN 0 ELSE 1 END, event_id) AS next_ts
  FROM valid WHERE event_type IN ('checkout_start', 'purchase'))
SELECT s.event_id, s.user_id, s.ts + INTERVAL 30 SECOND AS abandoned_at,
       coalesce(s.email, cur.email) AS contact_email, cur.country_code, cur.city
FROM seq s LEFT JOIN cur USING (user_id)
WHERE s.event_type = 'checkout_start' AND (s.next_ts IS NULL OR s.next_ts > s.ts + INTERVAL 30 SECOND)""")


def _velocity_sql(event_type: str, key: str, seconds: int, n: int, source: str = "valid",
                  extra: str = "") -> str:
    return f"""
SELECT event_id, {extra}user_id, ts, count FROM (
  SELECT *, count(*) OVER (PARTITION BY {key} ORDER BY ts
                           RANGE BETWEEN INTERVAL {seconds} SECOND PRECEDING AND CURRENT ROW) AS count
  FROM {source} WHERE event_type = '{event_type}' AND {key} IS NOT NULL)
WHERE count >= {n}"""


CART_VELOCITY_SQL = with_events(_velocity_sql("add_to_cart", "user_id", 5, 10))
PURCHASE_VELOCITY_SQL = with_events(_velocity_sql("purchase", "user_id", 10, 50))
IP_PURCHASE_VELOCITY_SQL = with_events(f"""
WITH {_CURRENT},
ep AS (SELECT v.*, cur.ip_address FROM valid v LEFT JOIN cur USING (user_id) WHERE v.event_type = 'purchase')
{_velocity_sql("purchase", "ip_address", 10, 50, source="ep", extra="ip_address, ")}""")

PAST_BEHAVIOR_SQL = with_events("""
SELECT event_id, user_id, event_type, ts,
       coalesce(count(*) FILTER (WHERE event_type = 'purchase') OVER w, 0) AS prior_purchases,
       max(ts) FILTER (WHERE event_type = 'purchase') OVER w AS last_purchase_at
FROM valid
WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""")

FRAUD_REVIEW_QUEUE_SQL = with_events(f"""
WITH {_CURRENT},
f AS (
  SELECT user_id, ts, 1 AS c, 0 AS p FROM ({_velocity_sql("add_to_cart", "user_id", 5, 10)})
  UNION ALL
  SELECT user_id, ts, 0, 1 FROM ({_velocity_sql("purchase", "user_id", 10, 50)}))
SELECT user_id, CAST(sum(c) AS BIGINT) AS flagged_cart_adds, CAST(sum(p) AS BIGINT) AS flagged_purchases,
       min(ts) AS first_flagged_at, max(ts) AS last_flagged_at,
       any_value(cur.country_code) AS country_code, any_value(cur.ip_address) AS ip_address
FROM f LEFT JOIN cur USING (user_id) GROUP BY user_id""")
