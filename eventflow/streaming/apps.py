"""Streaming applications: the jobs of :mod:`eventflow.streaming.jobs` wired to sinks.

Every starter returns the started ``StreamingQuery`` objects; callers decide
whether to await them (a service) or run them to the end of the available input
(``trigger={"availableNow": True}``, a replay or a scheduled catch-up).
Checkpoint folders must live on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators.envelope import ENVELOPE_COLUMNS, ad_clicks
from eventflow.operators.quality import tap_lines
from eventflow.operators.customers import enrich_events
from eventflow.operators.sensors import quarantined_readings, reading_messages, route_readings, unpivot_snapshots
from eventflow.sources import sinks
from eventflow.streaming import jobs

ALERTS_TOPIC = "abandoned-checkouts"
FLATTENED_TOPIC = "user-events-flatten"
VELOCITY_TOPIC = "velocity-alerts"
DROPOFF_TOPIC = "campaign-dropoff-alerts"


def start_abandoned_checkout_alerts(raw: DataFrame, alerts_path: str, destination: str, checkpoint: str,
                                    timeout="30 seconds", lateness=jobs.DEFAULT_LATENESS,
                                    trigger: dict | None = None, kafka_options: dict | None = None):
    """Alert rows to a table and JSON messages keyed by user to the alerts topic.

    One streaming query keeps the per-user session state and fans each micro-batch
    out to both outputs.
    """
    return [_start_alerts(jobs.abandoned_checkout_stream(raw, timeout, lateness), alerts_path, destination, checkpoint,
                          trigger, kafka_options)]


def _start_alerts(alerts: DataFrame, alerts_path: str, destination: str, checkpoint: str, trigger: dict | None,
                  kafka_options: dict | None) -> StreamingQuery:
    return _to_table_and_topic(jobs.alert_message_value(alerts), ("value",), ALERTS_TOPIC, alerts_path, destination, checkpoint,
                               trigger, kafka_options)


def _to_table_and_topic(alerts: DataFrame, only_in_message: tuple[str, ...], topic: str, alerts_path: str, destination: str,
                        checkpoint: str, trigger: dict | None, kafka_options: dict | None) -> StreamingQuery:
    """Write alerts with a message ``key`` and ``value`` to a table and a topic in one query."""
    target = f"kafka:{topic}" if kafka_options else sinks.topic_path(destination, topic)
    outputs = {alerts_path: lambda b: b.drop(*only_in_message), target: lambda b: b.select("key", "value")}
    return sinks.start_fan_out(alerts, outputs, checkpoint, trigger, kafka_options)


def _start_window_alerts(alerts: DataFrame, key: str, topic: str, *sink) -> StreamingQuery:
    message = alerts.select("*", F.col(key).alias("key"), F.to_json(F.struct(*alerts.columns)).alias("value"))
    return _to_table_and_topic(message, ("key", "value"), topic, *sink)


def start_ip_velocity_alerts(raw: DataFrame, profiles: DataFrame, alerts_path: str, destination: str, checkpoint: str,
                             n: int = 50, within="10 seconds", slide="1 second", lateness=jobs.DEFAULT_LATENESS,
                             trigger: dict | None = None, kafka_options: dict | None = None) -> StreamingQuery:
    """Alerts on many purchases from one IP address, as a table and as messages keyed by the address."""
    alerts = jobs.ip_velocity_alert_stream(raw, profiles, n, within, slide, lateness)
    return _start_window_alerts(alerts, "ip_address", VELOCITY_TOPIC, alerts_path, destination, checkpoint, trigger, kafka_options)


def start_campaign_dropoff_alerts(raw: DataFrame, alerts_path: str, destination: str, checkpoint: str, start="ad_impression",
                                  end="ad_click", size="1 day", below: float = 0.2, lateness=jobs.DEFAULT_LATENESS,
                                  trigger: dict | None = None, kafka_options: dict | None = None) -> StreamingQuery:
    """Alerts on campaigns that lose too many users between two steps, as a table and as messages keyed by campaign."""
    alerts = jobs.campaign_dropoff_stream(raw, start, end, size, below, lateness)
    return _start_window_alerts(alerts, "campaign_id", DROPOFF_TOPIC, alerts_path, destination, checkpoint, trigger, kafka_options)


def read_alerts(spark, alerts_path: str) -> DataFrame:
    """The alert table written by :func:`start_abandoned_checkout_alerts`."""
    return sinks.read_batches(spark, alerts_path).drop("batch_id")


def start_event_table_ingest(raw: DataFrame, table_path: str, destination: str, checkpoint: str,
                             trigger: dict | None = None, kafka_options: dict | None = None):
    """Envelopes appended to the event table (partitioned by event_date) and published,
    keyed by the original key, to the flattened topic."""
    envelopes = jobs.envelope_stream(raw)
    table = sinks.start_append(envelopes.select(*ENVELOPE_COLUMNS), table_path, f"{checkpoint}/table", trigger,
                               partition_by=("event_date",))
    topic = sinks.start_messages(jobs.envelope_messages(envelopes), destination, FLATTENED_TOPIC,
                                 f"{checkpoint}/topic", trigger, kafka_options)
    return [table, topic]


def start_ad_clicks_view(envelopes: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Keep the refined ad-click view current as envelope rows land."""
    return sinks.start_append(ad_clicks(envelopes), path, checkpoint, trigger)


def start_raw_tap(raw: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Log lines of every raw record to a text sink."""
    return sinks.start_append(tap_lines(raw), path, checkpoint, trigger, fmt="text")


def start_event_topology(raw: DataFrame, root: str, checkpoint: str, timeout="30 seconds",
                         lateness=jobs.DEFAULT_LATENESS, trigger: dict | None = None,
                         kafka_options: dict | None = None) -> list[StreamingQuery]:
    """The tap, abandoned-checkout and envelope branches from a single read of the raw topic.

    One query reads the topic and writes each micro-batch to the tap, the event table,
    the flattened topic and a feed of checkouts and purchases. The alert job keeps its
    per-user state in a second query, which reads only that feed. A run with trigger
    availableNow waits for the first query, so that the alerts cover all of its events.
    Read the outputs with :func:`read_topology_branch` and :func:`read_alerts`.
    """
    table, feed = f"{root}/event_table", f"{root}/checkout_feed"
    flattened = f"kafka:{FLATTENED_TOPIC}" if kafka_options else sinks.topic_path(f"{root}/messages", FLATTENED_TOPIC)
    outputs = {
        f"{root}/tap": tap_lines,
        table: lambda batch: jobs.envelope_stream(batch).select(*ENVELOPE_COLUMNS),
        flattened: lambda batch: jobs.envelope_messages(jobs.envelope_stream(batch)),
        feed: jobs.checkout_feed,
    }
    reader = sinks.start_fan_out(raw, outputs, f"{checkpoint}/topic", trigger, kafka_options, {table: ("event_date",)})
    if "availableNow" in (trigger or {}):
        reader.awaitTermination()
    alerts = jobs.abandoned_in_feed(jobs.read_checkout_feed(raw, feed), timeout, lateness)
    return [reader, _start_alerts(alerts, f"{root}/alerts", f"{root}/messages", f"{checkpoint}/alerts", trigger,
                                  kafka_options)]


def read_topology_branch(spark, root: str, branch: str) -> DataFrame:
    """The ``tap``, ``event_table`` or ``checkout_feed`` written by :func:`start_event_topology`."""
    return sinks.read_batches(spark, f"{root}/{branch}").drop("batch_id")


def start_sensor_routing(readings: DataFrame, destination: str, checkpoint: str, quarantine_path: str,
                         trigger: dict | None = None, kafka_options: dict | None = None):
    """Route valid readings to per-metric topics and quarantine the rest."""
    return [sinks.start_messages(reading_messages(route_readings(readings)), destination, None, f"{checkpoint}/routed",
                                 trigger, kafka_options),
            sinks.start_append(quarantined_readings(readings), quarantine_path, f"{checkpoint}/quarantine", trigger)]


def publish_readings(readings: DataFrame, destination: str, kafka_options: dict | None = None) -> None:
    """Publish the valid readings of a table to per-metric topics; snapshots go through ``unpivot_snapshots`` first."""
    sinks.write_messages(reading_messages(route_readings(readings)), destination, kafka_options=kafka_options)


def start_live_funnel(raw: DataFrame, path: str, checkpoint: str, size="1 hour",
                      lateness=jobs.DEFAULT_LATENESS, trigger: dict | None = None) -> StreamingQuery:
    """The per-window funnel in update mode: every micro-batch rewrites the rows of
    the windows it changed, so dashboards see windows fill; read the current table
    with :func:`read_live_funnel`."""
    return sinks.start_upserts(jobs.windowed_funnel_stream(raw, size, lateness), path, checkpoint, trigger)


def read_live_funnel(spark, path: str) -> DataFrame:
    return sinks.read_upserts(spark, path, ["window_start", "step"]).select(
        "window_start", "window_end", "step", "event_type", "events", "ratio")


def start_snapshot_routing(snapshots: DataFrame, destination: str, checkpoint: str,
                           trigger: dict | None = None, kafka_options: dict | None = None) -> StreamingQuery:
    """Split each wide snapshot into per-metric readings, normalise them and write each
    as JSON to the topic named after its metric."""
    return sinks.start_messages(reading_messages(route_readings(unpivot_snapshots(snapshots))), destination, None,
                                checkpoint, trigger, kafka_options)


def start_enrichment(events: DataFrame, profiles: DataFrame, path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Enrich a stream of typed events with the static current-profile table."""
    enriched = enrich_events(events, profiles).select("event_id", "user_id", "event_type", "ts", "country_code",
                                                      "city", "ip_address")
    return sinks.start_append(enriched, path, checkpoint, trigger)


def await_all(queries) -> None:
    for q in queries:
        q.awaitTermination()
