"""Event-level queries over the raw topic: decoding, re-keying, encoding and checkouts.

Each function reads the tables under ``folder`` and returns a DataFrame; parameters
default to the production settings of the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.operators import checkout as C
from eventflow.operators.encode import encode_events as _encode, to_messages
from eventflow.operators import validate as V
from eventflow.operators.validate import parse_events, valid_events, validate_events as _validate
from eventflow.plans.reference_sql import with_events
from eventflow.session import new_work_dir
from eventflow.sources.sinks import read_messages, write_messages
from eventflow.sources.tables import read_raw_events

USER_EVENTS_TOPIC = "user-events"


CHECKOUTS_AND_PURCHASES = ("checkout_start", "purchase")


def _events(spark, folder, types, columns=None) -> DataFrame:
    return valid_events(read_raw_events(spark, folder), columns, types)


def validate_events(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Every raw record with its validation error and typed columns.

    Invalid records, as received and with their error, go to the table ``quarantine``, by
    default a fresh folder under the checkpoint root.
    """
    raw = read_raw_events(spark, folder)
    V.quarantine(raw).write.mode("append").parquet(quarantine or new_work_dir(spark, "invalid-events"))
    return _validate(raw)


def checkout_events(spark: SparkSession, folder: str) -> DataFrame:
    """Valid checkout_start records (re-deliveries kept)."""
    return C.checkout_events(parse_events(read_raw_events(spark, folder)))


def purchase_events(spark: SparkSession, folder: str) -> DataFrame:
    """Valid purchase records (re-deliveries kept)."""
    return C.purchase_events(parse_events(read_raw_events(spark, folder)))


def events_keyed_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Valid checkout and purchase records keyed by user."""
    return C.events_keyed_by_user(parse_events(read_raw_events(spark, folder)))


def encode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid events encoded back to producer JSON."""
    return _encode(valid_events(read_raw_events(spark, folder)))


def publish_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid events as JSON messages keyed by journey, ready for the user-events topic."""
    return to_messages(valid_events(read_raw_events(spark, folder)), key="tracking_id")


def publish_events(spark: SparkSession, folder: str, destination: str | None = None,
                   kafka_options: dict | None = None) -> DataFrame:
    """Publish distinct valid events to the user-events topic and return what the topic holds.

    Without ``destination`` a fresh folder under the checkpoint root stands in for
    the topic. Reading the messages back and decoding them gives the input events.
    """
    target = destination or new_work_dir(spark, "publish-events") + "/messages"
    write_messages(publish_messages(spark, folder), target, USER_EVENTS_TOPIC, kafka_options=kafka_options)
    if kafka_options:
        return publish_messages(spark, folder)
    return read_messages(spark, target, USER_EVENTS_TOPIC)


def abandoned_checkouts(spark: SparkSession, folder: str, timeout="30 seconds") -> DataFrame:
    """Abandoned checkouts over the complete topic (batch form of the streaming alert job)."""
    return C.abandoned_checkouts(_events(spark, folder, CHECKOUTS_AND_PURCHASES), timeout=timeout)


def latest_checkouts(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's most recent checkout, the keyed state a recovery flow would act on."""
    return C.latest_checkouts(_events(spark, folder, ("checkout_start",)))


def pending_checkouts(spark: SparkSession, folder: str, as_of="2025-03-20T12:00:00Z",
                      timeout="30 seconds") -> DataFrame:
    """Checkouts still open at ``as_of``: neither cleared by a later event nor timed out."""
    return C.pending_checkouts(_events(spark, folder, CHECKOUTS_AND_PURCHASES), as_of=as_of, timeout=timeout)


def join_checkouts_purchases(spark: SparkSession, folder: str, window="10 seconds") -> DataFrame:
    """Every checkout paired with each purchase of the same user within +/- ``window``."""
    return C.join_checkouts_purchases(_events(spark, folder, CHECKOUTS_AND_PURCHASES), window=window)


def unmatched_checkouts(spark: SparkSession, folder: str, window="10 seconds") -> DataFrame:
    """Checkouts with no purchase of the same user within +/- ``window``."""
    columns = ("user_id", "event_type", "ts", "timestamp", "cart_items", "email")
    return C.unmatched_checkouts(_events(spark, folder, CHECKOUTS_AND_PURCHASES, columns), window=window)


def retargeting_candidates(spark: SparkSession, folder: str, wait="10 minutes") -> DataFrame:
    """Ad clicks not followed by a purchase within ``wait``, with the time to send an offer."""
    columns = ("user_id", "event_type", "ts", "tracking_id", "campaign_id", "ad_platform")
    return C.retargeting_candidates(_events(spark, folder, ("ad_click", "purchase"), columns), wait=wait)


def checkout_purchase_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and tail checkout-to-purchase time per payment method."""
    columns = ("user_id", "event_type", "ts", "payment_method")
    return C.checkout_purchase_latency_quantiles(
        valid_events(read_raw_events(spark, folder), columns, CHECKOUTS_AND_PURCHASES))


def correct_event_times(spark: SparkSession, folder: str, source_tz: str = "UTC-03:00", target: str | None = None,
                        kafka_options: dict | None = None) -> DataFrame:
    """Events whose producer marked its local time as UTC, republished with their true times.

    Corrected events keep their key; invalid records are written unchanged, with their
    error, to ``quarantine``. Both go under ``target``, by default a fresh folder
    under the checkpoint root.
    """
    target = target or new_work_dir(spark, "corrected-events")
    raw = read_raw_events(spark, folder)
    corrected = V.correct_event_times(raw, source_tz)
    write_messages(corrected, f"{target}/messages", USER_EVENTS_TOPIC, kafka_options=kafka_options)
    V.quarantine(raw).write.parquet(f"{target}/quarantine")
    return corrected


# --- DuckDB reference statements (test oracles) -------------------------------


VALIDATE_EVENTS_SQL = with_events("""
SELECT partition, "offset", error, event_id, tracking_id, timestamp, ts, user_id, event_type, campaign_id,
       ad_platform, device, landing_page, referrer, product_id, cart_items, email, order_id, payment_method
FROM validated""")

CHECKOUT_EVENTS_SQL = with_events("""
SELECT event_id, tracking_id, timestamp, ts, user_id, cart_items, email
FROM validated WHERE error IS NULL AND event_type = 'checkout_start'""")

PURCHASE_EVENTS_SQL = with_events("""
SELECT event_id, tracking_id, timestamp, ts, user_id, order_id, payment_method
FROM validated WHERE error IS NULL AND event_type = 'purchase'""")

EVENTS_KEYED_BY_USER_SQL = with_events("""
SELECT CAST(user_id AS VARCHAR) AS key, event_id, event_type, user_id, ts
FROM validated WHERE error IS NULL AND event_type IN ('checkout_start', 'purchase')""")

ABANDONED_CHECKOUTS_SQL = with_events("""
WITH seq AS (
  SELECT *, lead(ts) OVER (PARTITION BY user_id ORDER BY ts,
             CASE WHEN event_type = 'checkout_start' THEN 0 ELSE 1 END, event_id) AS next_ts
  FROM valid WHERE event_type IN ('checkout_start', 'purchase'))
SELECT CAST(user_id AS VARCHAR) AS key, event_id, timestamp, user_id, cart_items, event_type, email,
       ts + INTERVAL 30 SECOND AS abandoned_at
FROM seq
WHERE event_type = 'checkout_start' AND (next_ts IS NULL OR next_ts > ts + INTERVAL 30 SECOND)""")

LATEST_CHECKOUTS_SQL = with_events("""
SELECT user_id, event_id, ts, cart_items, email FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) AS rn
  FROM valid WHERE event_type = 'checkout_start')
WHERE rn = 1""")

PENDING_CHECKOUTS_SQL = with_events("""
WITH cp AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC,
             CASE WHEN event_type = 'checkout_start' THEN 0 ELSE 1 END DESC, event_id DESC) AS rn
  FROM valid
  WHERE event_type IN ('checkout_start', 'purchase') AND ts <= TIMESTAMPTZ '2025-03-20 12:00:00+00')
SELECT user_id, event_id, ts, cart_items, email FROM cp
WHERE rn = 1 AND event_type = 'checkout_start'
  AND ts + INTERVAL 30 SECOND > TIMESTAMPTZ '2025-03-20 12:00:00+00'""")

JOIN_CHECKOUTS_PURCHASES_SQL = with_events("""
SELECT c.user_id, c.event_id AS checkout_event_id, c.ts AS checkout_ts, p.event_id AS purchase_event_id,
       p.ts AS purchase_ts, p.order_id
FROM valid c LEFT JOIN valid p
  ON p.event_type = 'purchase' AND p.user_id = c.user_id
 AND abs(epoch_us(p.ts) - epoch_us(c.ts)) <= 10000000
WHERE c.event_type = 'checkout_start'""")

UNMATCHED_CHECKOUTS_SQL = with_events("""
SELECT event_id, timestamp, ts, user_id, cart_items, email FROM valid c
WHERE c.event_type = 'checkout_start' AND NOT EXISTS (
  SELECT 1 FROM valid p WHERE p.event_type = 'purchase' AND p.user_id = c.user_id
    AND abs(epoch_us(p.ts) - epoch_us(c.ts)) <= 10000000)""")

RETARGETING_CANDIDATES_SQL = with_events("""
SELECT event_id, user_id, tracking_id, campaign_id, ad_platform, ts, ts + INTERVAL 10 MINUTE AS offer_at
FROM valid c
WHERE c.event_type = 'ad_click' AND NOT EXISTS (
  SELECT 1 FROM valid p WHERE p.event_type = 'purchase' AND p.user_id = c.user_id
    AND p.ts >= c.ts AND p.ts <= c.ts + INTERVAL 10 MINUTE)""")
