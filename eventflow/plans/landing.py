"""Landing the topic in the event table, the refined ad-click view and quality reports."""

from __future__ import annotations

from eventflow.operators import envelope as E
from eventflow.operators import quality as Q
from eventflow.plans.reference_sql import with_events
from eventflow.session import new_work_dir
from eventflow.sources.tables import read_raw_events, read_table


def flattened_events(spark, folder):
    """Envelope rows of the whole topic as a batch (the rows the ingest stream lands)."""
    return E.flatten_events(read_raw_events(spark, folder)).select(*E.ENVELOPE_COLUMNS)


def event_table_backfill(spark, folder, table_path: str | None = None):
    """Land the whole topic in the event table and return the table as written.

    Without ``table_path`` a fresh folder under the checkpoint root is used.
    """
    path = table_path or new_work_dir(spark, "event-table") + "/table"
    E.write_event_table(E.flatten_events(read_raw_events(spark, folder)), path)
    return E.read_event_table(spark, path)


def ad_clicks(spark, folder):
    """The refined ad-click view of the event table."""
    return E.ad_clicks(read_table(spark, folder, "event_log"))


def validation_error_summary(spark, folder):
    """Raw records per arrival day and validation outcome, with each outcome's share."""
    return Q.validation_error_summary(read_raw_events(spark, folder))


def event_log_quality_report(spark, folder):
    """Per stored event type: rows, distinct events and defect counts."""
    return Q.event_log_quality_report(read_table(spark, folder, "event_log"))


def duplicate_events(spark, folder):
    """Event ids delivered more than once, with distinct offsets and arrival span."""
    return Q.duplicate_events(read_raw_events(spark, folder))


def late_events(spark, folder, grace="10 minutes"):
    """Valid records more than ``grace`` behind the event-time high-water mark on arrival."""
    return Q.late_events(read_raw_events(spark, folder), grace=grace)


def raw_event_tap(spark, folder, target: str | None = None):
    """Every raw record as one log line, also written as text to ``target``, by default a fresh folder under the checkpoint root."""
    lines = Q.tap_lines(read_raw_events(spark, folder))
    lines.write.mode("append").text(target or new_work_dir(spark, "event-tap"))
    return lines


def delivery_latency_report(spark, folder):
    """Hourly delay from event to topic (mean, 95th and 99th percentile, maximum) and busiest second."""
    return Q.delivery_latency_report(read_raw_events(spark, folder))


def merged_event_history(spark, folder, target: str | None = None):
    """Merge the topic's records into the landed event table: one row for every event.

    Writes the merged table and a quarantine of records without an event id under
    ``target``, by default a fresh folder under the checkpoint root.
    """
    target = target or new_work_dir(spark, "merged-events")
    raw = read_raw_events(spark, folder)
    E.unmergeable_records(raw).write.parquet(f"{target}/quarantine")
    E.merge_events(read_table(spark, folder, "event_log"), raw).write.parquet(f"{target}/events")
    return spark.read.parquet(f"{target}/events")


# --- DuckDB reference statements (test oracles) -------------------------------


AD_CLICKS_SQL = """
SELECT event_id, tracking_id, timestamp,
       CASE WHEN json_valid(event_data) AND json_type(event_data, '$.campaign_id') = 'VARCHAR'
            THEN json_extract_string(event_data, '$.campaign_id') END AS campaign_id,
       CASE WHEN json_valid(event_data) AND json_type(event_data, '$.ad_platform') = 'VARCHAR'
            THEN json_extract_string(event_data, '$.ad_platform') END AS ad_platform,
       CASE WHEN json_valid(event_data) AND json_type(event_data, '$.landing_page') = 'VARCHAR'
            THEN json_extract_string(event_data, '$.landing_page') END AS landing_page
FROM event_log WHERE event_type = 'ad_click'"""

VALIDATION_ERROR_SUMMARY_SQL = with_events("""
SELECT CAST(timezone('UTC', kafka_ts) AS DATE) AS day, error, count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY CAST(timezone('UTC', kafka_ts) AS DATE)) AS share
FROM validated GROUP BY 1, 2""")

EVENT_LOG_QUALITY_REPORT_SQL = """
SELECT event_type, count(*) AS records, count(DISTINCT event_id) AS distinct_events,
       count(*) FILTER (WHERE user_id = 0) AS missing_user,
       count(*) FILTER (WHERE tracking_id = '') AS missing_tracking,
       count(*) FILTER (WHERE timestamp IS NULL OR NOT regexp_full_match(timestamp,
         '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})')) AS bad_timestamp,
       count(*) FILTER (WHERE event_data = '{}') AS empty_data
FROM event_log GROUP BY event_type"""

DUPLICATE_EVENTS_SQL = with_events("""
SELECT event_id, count(*) AS records, count(DISTINCT (partition, "offset")) AS offsets,
       min(kafka_ts) AS first_kafka_ts, max(kafka_ts) AS last_kafka_ts
FROM validated WHERE error IS NULL GROUP BY event_id HAVING count(*) >= 2""")

LATE_EVENTS_SQL = with_events("""
WITH m AS (
  SELECT *, max(ts) OVER (ORDER BY kafka_ts RANGE BETWEEN UNBOUNDED PRECEDING
                          AND INTERVAL 1 MICROSECOND PRECEDING) AS mark
  FROM validated WHERE error IS NULL)
SELECT partition, "offset", event_id, ts, kafka_ts, (epoch_us(mark) - epoch_us(ts)) / 1e6 AS behind_seconds
FROM m WHERE mark IS NOT NULL AND ts < mark - INTERVAL 10 MINUTE""")

RAW_EVENT_TAP_SQL = """
SELECT 'Received event - key: ' || coalesce(key, 'null') || ', value: ' || coalesce(value, 'null') AS line
FROM raw_events"""
