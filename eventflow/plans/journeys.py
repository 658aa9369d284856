"""Journey, funnel and campaign reports over the raw topic and the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators import attribution as A
from eventflow.operators import journeys as J
from eventflow.functions.time import to_micros
from eventflow.operators.checkout import CHECKOUT, ORDER, PURCHASE, checkout_outcomes, checkout_sequence
from eventflow.operators.sequence import with_next_within, with_range_count
from eventflow.operators.validate import parse_events, valid_events
from eventflow.plans.reference_sql import with_events
from eventflow.schemas import FUNNEL_STEPS
from eventflow.sources.sinks import published
from eventflow.sources.tables import read_raw_events, read_table


def _events(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    return valid_events(read_raw_events(spark, folder), columns)


# Columns of the reports that read the events twice (see valid_events).
_ATTRIBUTION = ("tracking_id", "ts", "user_id", "event_type", "campaign_id")


def journey_summary(spark, folder):
    """One row per journey: user, span, size, furthest step, campaign and purchase flag."""
    return J.journey_summary(_events(spark, folder))


def funnel_conversion(spark, folder, unit: str = "tracking_id"):
    """Units (journeys or users) reaching each funnel step, with conversion and drop-off."""
    return J.funnel_conversion(_events(spark, folder), unit=unit)


def funnel_by_segment(spark, folder):
    """Journeys reaching each funnel step per ad platform and device."""
    return J.funnel_by_segment(_events(spark, folder))


def funnel_over_event_table(spark, folder):
    """Journey funnel counts over the landed envelope table."""
    return J.envelope_funnel(read_table(spark, folder, "event_log"))


def dropoff_alerts(spark, folder, below: float = 0.20, destination: str | None = None, kafka_options: dict | None = None):
    """Campaigns whose click-to-cart conversion is below ``below``; each is also published to the campaign-alerts topic."""
    return published(J.dropoff_alerts(_events(spark, folder), below=below), J.dropoff_messages, "campaign-alerts",
                     destination, kafka_options)


def abandoned_products(spark, folder):
    """Products carted in journeys that bought nothing, with the number of such journeys."""
    return J.abandoned_products(_events(spark, folder, ("tracking_id", "event_type", "product_id")))


def top_abandoned_products(spark, folder, k: int = 10):
    """The ``k`` products abandoned in the most journeys."""
    return J.top_abandoned_products(_events(spark, folder, ("tracking_id", "event_type", "product_id")), k=k)


def frequent_abandoners(spark, folder, min_journeys: int = 3):
    """Users with at least ``min_journeys`` journeys that carted and never bought."""
    return J.frequent_abandoners(_events(spark, folder), min_journeys=min_journeys)


def cart_reminders(spark, folder, min_adds: int = 3, destination: str | None = None, kafka_options: dict | None = None):
    """Journeys with at least ``min_adds`` cart adds and no purchase; a reminder for each goes to the cart-reminders topic."""
    return published(J.cart_reminders(_events(spark, folder), min_adds=min_adds), J.reminder_messages, "cart-reminders",
                     destination, kafka_options)


def campaign_conversion(spark, folder):
    """Clicks, purchases and purchases per click of each campaign's attributed journeys."""
    return J.campaign_conversion(_events(spark, folder))


def reallocate_budget(spark, folder, total: float = 1_000_000.0):
    """Campaigns ranked by purchase rate with a ``total`` budget split in proportion to it."""
    return J.reallocate_budget(J.campaign_conversion(_events(spark, folder)), total=total)


def drop_bounced_journeys(spark, folder, min_events: int = 2):
    """Events of journeys with at least ``min_events`` events (single-event journeys removed)."""
    return J.drop_bounced_journeys(_events(spark, folder, ("tracking_id", "user_id", "event_type", "ts")),
                                   min_events=min_events)


def journey_path_counts(spark, folder):
    """How many journeys follow each sequence of event types, and how many of them bought."""
    return J.journey_path_counts(_events(spark, folder, ("tracking_id", "ts", "event_type")))


def daily_campaign_report(spark, folder):
    """Per UTC day and campaign: events per funnel step, distinct users and click-through rate."""
    return J.daily_campaign_report(_events(spark, folder, _ATTRIBUTION))


def approx_daily_unique_users(spark, folder):
    """Estimated distinct users per UTC day and campaign from HyperLogLog sketches."""
    return J.approx_daily_unique_users(_events(spark, folder, _ATTRIBUTION))


def user_lifetime_summary(spark, folder):
    """Per user: journeys, events, purchases, campaigns seen, first and last activity."""
    return J.user_lifetime_summary(_events(spark, folder))


def approx_top_carted_products(spark, folder, k: int = 20):
    """The ``k`` products added to carts most often."""
    return J.top_carted_products(_events(spark, folder), k=k)


def campaign_abandonment_rate(spark, folder, timeout="30 seconds"):
    """Per attributed campaign: checkouts, abandoned checkouts and their ratio."""
    events = _events(spark, folder, _ATTRIBUTION)
    outcomes = (checkout_outcomes(events, timeout=timeout).filter(F.col("tracking_id").isNotNull())
                .select("tracking_id", "abandoned"))
    per = (outcomes.join(J.journey_campaigns(events), "tracking_id").groupBy(F.col("_campaign").alias("campaign_id"))
           .agg(F.count(F.lit(1)).alias("checkouts"), F.count_if(F.col("abandoned")).alias("abandoned")))
    return per.withColumn("rate", F.col("abandoned") / F.col("checkouts"))


def checkout_recovery_rate(spark, folder, timeout="30 seconds", recovery="24 hours"):
    """Per attributed campaign: abandoned checkouts and how many the user recovered
    with a purchase within ``recovery`` after the checkout, for judging reminder value."""
    events = _events(spark, folder, _ATTRIBUTION)
    ranked = checkout_sequence(events)
    flagged = with_next_within(ranked, ["user_id"], list(ORDER), ["event_id"], to_micros(timeout), prefix="next_")
    abandoned = (F.col("event_type") == CHECKOUT) & F.col("next_event_id").isNull()
    recovered = with_range_count(flagged, ["user_id"], abandoned, F.col("event_type") == PURCHASE,
                                 0, to_micros(recovery), name="_purchases")
    per = (recovered.filter(F.col("tracking_id").isNotNull()).select("tracking_id", "_purchases")
           .join(J.journey_campaigns(events), "tracking_id").groupBy(F.col("_campaign").alias("campaign_id"))
           .agg(F.count(F.lit(1)).alias("abandoned"), F.count_if(F.col("_purchases") > 0).alias("recovered")))
    return per.withColumn("recovery_rate", F.col("recovered") / F.col("abandoned"))


def multi_touch_attribution(spark, folder, lookback="7 days"):
    """Purchases and shared credit of each campaign whose ads the buyer clicked within ``lookback`` before."""
    raw = read_raw_events(spark, folder)
    purchases = valid_events(raw, ("user_id", "ts"), ("purchase",))
    clicks = parse_events(raw, types=("ad_click",)).select(*A.CLICK_COLUMNS).unionByName(
        A.stored_clicks(read_table(spark, folder, "event_log")))
    return A.multi_touch_attribution(purchases, clicks, lookback)


# --- DuckDB reference statements (test oracles) -------------------------------

_STEP = ("CASE event_type " + " ".join(f"WHEN '{n}' THEN {i}" for i, n in enumerate(FUNNEL_STEPS, 1))
         + " END")
_HAS = ", ".join(f"bool_or(event_type = '{n}') AS h{i}" for i, n in enumerate(FUNNEL_STEPS, 1))
_REACH = {i: " AND ".join(f"h{k}" for k in range(1, i + 1)) for i in range(1, 7)}
_COUNTS = ", ".join(f"count(*) FILTER (WHERE {_REACH[i]}) AS c{i}" for i in range(1, 7))
_UNPIVOT = " UNION ALL ".join(
    f"SELECT {i} AS step, '{n}' AS event_type, c{i} AS n, {'c' + str(i - 1) if i > 1 else 'NULL'} AS prev, "
    f"c1 AS first FROM c" for i, n in enumerate(FUNNEL_STEPS, 1))

JOURNEY_SUMMARY_SQL = with_events(f"""
SELECT tracking_id, arg_min(user_id, (ts, event_id)) AS user_id, min(ts) AS started_at, max(ts) AS ended_at,
       count(*) AS events, max({_STEP}) AS max_step,
       arg_min(campaign_id, (ts, event_id)) FILTER (WHERE campaign_id IS NOT NULL) AS campaign_id,
       bool_or(event_type = 'purchase') AS purchased
FROM valid WHERE tracking_id IS NOT NULL GROUP BY tracking_id""")

FUNNEL_CONVERSION_SQL = with_events(f"""
WITH u AS (SELECT tracking_id, {_HAS} FROM valid WHERE tracking_id IS NOT NULL GROUP BY tracking_id),
c AS (SELECT {_COUNTS} FROM u),
s AS ({_UNPIVOT})
SELECT step, event_type, n AS units,
       CASE WHEN step = 1 THEN 1.0 ELSE n / NULLIF(prev, 0) END AS conversion,
       1 - CASE WHEN step = 1 THEN 1.0 ELSE n / NULLIF(prev, 0) END AS drop_off,
       n / NULLIF(first, 0) AS from_start
FROM s""")

FUNNEL_BY_SEGMENT_SQL = with_events(f"""
WITH j AS (
  SELECT tracking_id,
         arg_min(ad_platform, (ts, event_id)) FILTER (WHERE ad_platform IS NOT NULL) AS ad_platform,
         arg_min(device, (ts, event_id)) FILTER (WHERE event_type = 'ad_impression' AND device IS NOT NULL)
           AS device, {_HAS}
  FROM valid WHERE tracking_id IS NOT NULL GROUP BY tracking_id),
c AS (SELECT ad_platform, device, {_COUNTS} FROM j GROUP BY ad_platform, device),
s AS ({" UNION ALL ".join(f"SELECT ad_platform, device, {i} AS step, c{i} AS n, c1 AS first FROM c" for i in range(1, 7))})
SELECT ad_platform, device, step, n AS journeys, n / NULLIF(first, 0) AS from_start FROM s""")

FUNNEL_OVER_EVENT_TABLE_SQL = f"""
WITH d AS (SELECT DISTINCT ON (event_id) * FROM event_log),
u AS (SELECT tracking_id, {_HAS} FROM d WHERE tracking_id <> ''
        AND event_type IN ({", ".join(f"'{n}'" for n in FUNNEL_STEPS)}) GROUP BY tracking_id),
c AS (SELECT {_COUNTS} FROM u),
s AS ({" UNION ALL ".join(f"SELECT {i} AS step, '{n}' AS event_type, c{i} AS n, c1 AS first FROM c" for i, n in enumerate(FUNNEL_STEPS, 1))})
SELECT step, event_type, n AS journeys, n / NULLIF(first, 0) AS from_start FROM s"""

_JOURNEYS = f"""
j AS (
  SELECT tracking_id, arg_min(user_id, (ts, event_id)) AS user_id,
         arg_min(campaign_id, (ts, event_id)) FILTER (WHERE campaign_id IS NOT NULL) AS campaign_id,
         count(*) FILTER (WHERE event_type = 'add_to_cart') AS adds,
         count(*) FILTER (WHERE event_type = 'ad_click') AS clicks,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
         max(ts) FILTER (WHERE event_type = 'add_to_cart') AS last_add_at, {_HAS}
  FROM valid WHERE tracking_id IS NOT NULL GROUP BY tracking_id)"""

DROPOFF_ALERTS_SQL = with_events(f"""
WITH {_JOURNEYS},
p AS (SELECT campaign_id, count(*) FILTER (WHERE h2) AS clicked, count(*) FILTER (WHERE h2 AND h4) AS carted
      FROM j WHERE campaign_id IS NOT NULL GROUP BY campaign_id)
SELECT campaign_id, clicked, carted, carted / clicked AS rate FROM p
WHERE clicked > 0 AND carted / clicked < 0.20""")

ABANDONED_PRODUCTS_SQL = with_events("""
SELECT a.product_id, count(DISTINCT a.tracking_id) AS journeys
FROM valid a
WHERE a.event_type = 'add_to_cart' AND a.tracking_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM valid p WHERE p.event_type = 'purchase' AND p.tracking_id = a.tracking_id)
GROUP BY a.product_id""")

TOP_ABANDONED_PRODUCTS_SQL = with_events("""
WITH a AS (
  SELECT a.product_id, count(DISTINCT a.tracking_id) AS journeys
  FROM valid a
  WHERE a.event_type = 'add_to_cart' AND a.tracking_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM valid p WHERE p.event_type = 'purchase' AND p.tracking_id = a.tracking_id)
  GROUP BY a.product_id)
SELECT CAST(row_number() OVER (ORDER BY journeys DESC, product_id ASC) AS INTEGER) AS rank, product_id, journeys
FROM a ORDER BY journeys DESC, product_id ASC LIMIT 10""")

FREQUENT_ABANDONERS_SQL = with_events(f"""
WITH {_JOURNEYS}
SELECT user_id, count(*) AS abandoned_journeys, max(last_add_at) AS last_abandoned_at
FROM j WHERE adds > 0 AND purchases = 0 GROUP BY user_id HAVING count(*) >= 3""")

CART_REMINDERS_SQL = with_events(f"""
WITH {_JOURNEYS}
SELECT tracking_id, user_id, adds, last_add_at FROM j WHERE adds >= 3 AND purchases = 0""")

CAMPAIGN_CONVERSION_SQL = with_events(f"""
WITH {_JOURNEYS}
SELECT campaign_id, CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(purchases) AS BIGINT) AS purchases,
       sum(purchases) / NULLIF(sum(clicks), 0) AS rate
FROM j WHERE campaign_id IS NOT NULL GROUP BY campaign_id""")

REALLOCATE_BUDGET_SQL = with_events(f"""
WITH {_JOURNEYS},
c AS (SELECT campaign_id, sum(purchases) / NULLIF(sum(clicks), 0) AS rate
      FROM j WHERE campaign_id IS NOT NULL GROUP BY campaign_id),
r AS (SELECT * FROM c WHERE rate IS NOT NULL)
SELECT campaign_id, rate, CAST(dense_rank() OVER (ORDER BY rate DESC) AS INTEGER) AS rank,
       rate / NULLIF(sum(rate) OVER (), 0) AS share,
       1000000.0 * rate / NULLIF(sum(rate) OVER (), 0) AS budget
FROM r""")

DROP_BOUNCED_JOURNEYS_SQL = with_events("""
SELECT event_id, tracking_id, user_id, event_type, ts FROM valid v
WHERE tracking_id IS NULL OR (SELECT count(*) FROM valid w WHERE w.tracking_id = v.tracking_id) >= 2""")

JOURNEY_PATH_COUNTS_SQL = with_events("""
WITH s AS (
  SELECT tracking_id, ts, event_id, event_type,
         lag(event_type) OVER (PARTITION BY tracking_id ORDER BY ts, event_id) AS prev
  FROM valid WHERE tracking_id IS NOT NULL),
p AS (
  SELECT tracking_id, string_agg(event_type, '>' ORDER BY ts, event_id) AS path
  FROM s WHERE prev IS NULL OR prev <> event_type GROUP BY tracking_id),
b AS (SELECT tracking_id, bool_or(event_type = 'purchase') AS bought FROM valid
      WHERE tracking_id IS NOT NULL GROUP BY tracking_id)
SELECT path, count(*) AS journeys, count(*) FILTER (WHERE bought) AS purchased
FROM p JOIN b USING (tracking_id) GROUP BY path""")

_ATTRIBUTED = """
jc AS (SELECT tracking_id, arg_min(campaign_id, (ts, event_id)) FILTER (WHERE campaign_id IS NOT NULL) AS campaign
       FROM valid WHERE tracking_id IS NOT NULL GROUP BY tracking_id),
ae AS (SELECT v.*, jc.campaign FROM valid v JOIN jc USING (tracking_id) WHERE jc.campaign IS NOT NULL)"""

DAILY_CAMPAIGN_REPORT_SQL = with_events(f"""
WITH {_ATTRIBUTED}
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, campaign AS campaign_id,
       count(*) FILTER (WHERE event_type = 'ad_impression') AS impressions,
       count(*) FILTER (WHERE event_type = 'ad_click') AS clicks,
       count(*) FILTER (WHERE event_type = 'landing_page_view') AS landing_views,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds,
       count(*) FILTER (WHERE event_type = 'checkout_start') AS checkouts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE event_type = 'ad_click')
         / NULLIF(count(*) FILTER (WHERE event_type = 'ad_impression'), 0) AS ctr
FROM ae GROUP BY 1, 2""")

USER_LIFETIME_SUMMARY_SQL = with_events("""
SELECT user_id, count(DISTINCT tracking_id) AS journeys, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(DISTINCT campaign_id) AS campaigns, min(ts) AS first_seen, max(ts) AS last_seen
FROM valid GROUP BY user_id""")

CAMPAIGN_ABANDONMENT_RATE_SQL = with_events(f"""
WITH {_ATTRIBUTED},
seq AS (
  SELECT *, lead(ts) OVER (PARTITION BY user_id ORDER BY ts,
             CASE WHEN event_type = 'checkout_start' THEN 0 ELSE 1 END, event_id) AS next_ts
  FROM valid WHERE event_type IN ('checkout_start', 'purchase')),
o AS (SELECT event_id, tracking_id, (next_ts IS NULL OR next_ts > ts + INTERVAL 30 SECOND) AS abandoned
      FROM seq WHERE event_type = 'checkout_start' AND tracking_id IS NOT NULL)
SELECT jc.campaign AS campaign_id, count(*) AS checkouts, count(*) FILTER (WHERE abandoned) AS abandoned,
       count(*) FILTER (WHERE abandoned) / count(*) AS rate
FROM o JOIN jc USING (tracking_id) WHERE jc.campaign IS NOT NULL GROUP BY 1""")

CHECKOUT_RECOVERY_RATE_SQL = with_events(f"""
WITH {_ATTRIBUTED},
seq AS (
  SELECT *, lead(ts) OVER (PARTITION BY user_id ORDER BY ts,
             CASE WHEN event_type = 'checkout_start' THEN 0 ELSE 1 END, event_id) AS next_ts
  FROM valid WHERE event_type IN ('checkout_start', 'purchase')),
a AS (SELECT * FROM seq WHERE event_type = 'checkout_start' AND tracking_id IS NOT NULL
        AND (next_ts IS NULL OR next_ts > ts + INTERVAL 30 SECOND)),
r AS (SELECT a.*, EXISTS (SELECT 1 FROM valid p WHERE p.event_type = 'purchase' AND p.user_id = a.user_id
                           AND p.ts >= a.ts AND p.ts <= a.ts + INTERVAL 24 HOUR) AS rec FROM a)
SELECT jc.campaign AS campaign_id, count(*) AS abandoned, count(*) FILTER (WHERE rec) AS recovered,
       count(*) FILTER (WHERE rec) / count(*) AS recovery_rate
FROM r JOIN jc USING (tracking_id) WHERE jc.campaign IS NOT NULL GROUP BY 1""")

MULTI_TOUCH_ATTRIBUTION_SQL = with_events("""
WITH stored AS (
  SELECT event_id, user_id, try_cast(timestamp AS TIMESTAMPTZ) AS ts,
         CASE WHEN json_valid(event_data) AND json_type(event_data, '$.campaign_id') = 'VARCHAR'
              THEN json_extract_string(event_data, '$.campaign_id') END AS campaign_id
  FROM event_log WHERE event_type = 'ad_click' AND user_id <> 0 AND regexp_full_match(timestamp,
    '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})')),
clicks AS (SELECT DISTINCT ON (event_id) * FROM (
  SELECT event_id, user_id, ts, campaign_id FROM valid WHERE event_type = 'ad_click'
  UNION ALL SELECT * FROM stored WHERE ts IS NOT NULL AND campaign_id IS NOT NULL)),
pairs AS (
  SELECT p.event_id, c.campaign_id, 1 / greatest(1, count(*) OVER (PARTITION BY p.event_id)) AS share
  FROM valid p LEFT JOIN clicks c ON c.user_id = p.user_id AND epoch_us(c.ts) <= epoch_us(p.ts)
   AND epoch_us(c.ts) >= epoch_us(p.ts) - 604800000000
  WHERE p.event_type = 'purchase')
SELECT campaign_id, count(DISTINCT event_id) AS purchases, sum(share) AS credit FROM pairs GROUP BY 1""")
