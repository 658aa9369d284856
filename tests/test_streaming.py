"""Streaming jobs: restarts from a checkpoint neither duplicate nor lose rows, and the
final stream output equals the batch operator. All records are made up for the test."""

import tempfile

from fixtures import event, iso, raw_frame
from eventflow.operators import checkout as C
from eventflow.operators.validate import valid_events
from eventflow.schemas import TABLE_SCHEMAS
from eventflow.sources import sinks
from eventflow.streaming import apps, jobs

ONCE = {"availableNow": True}

FIRST = [event("c1", "checkout_start", 0, user_id=1), event("p1", "purchase", 20, user_id=1),
         event("c2", "checkout_start", 5, user_id=2), event("c3", "checkout_start", 100, user_id=3),
         event("k1", "ad_click", 0, user_id=4)]
SECOND = [event("c1", "checkout_start", 0, user_id=1),  # a re-delivered copy
          event("c4", "checkout_start", 200, user_id=2), event("p4", "purchase", 215, user_id=2),
          event("c5", "checkout_start", 300, user_id=5)]
# A far-future purchase of a user no test looks at, so event time passes every deadline.
HEARTBEAT = [event("hb", "purchase", 10 ** 7, user_id=-1, tracking_id=None)]


def _stream(spark, folder):
    return spark.readStream.schema(TABLE_SCHEMAS["raw_events"]).option("maxFilesPerTrigger", "1").parquet(folder)


def _drop_file(spark, folder, name, values):
    raw_frame(spark, values).coalesce(1).write.parquet(f"{folder}/{name}")


def test_alerts_survive_restart(spark):
    work = tempfile.mkdtemp(prefix="stream-restart-")
    inbox = f"{work}/inbox"
    _drop_file(spark, inbox, "a", FIRST)
    args = dict(alerts_path=f"{work}/alerts", destination=f"{work}/messages", checkpoint=f"{work}/cp",
                timeout="30 seconds", lateness="1 hour", trigger=ONCE)
    apps.await_all(apps.start_abandoned_checkout_alerts(_stream(spark, f"{inbox}/*"), **args))
    _drop_file(spark, inbox, "b", SECOND)
    _drop_file(spark, inbox, "c", HEARTBEAT)
    apps.await_all(apps.start_abandoned_checkout_alerts(_stream(spark, f"{inbox}/*"), **args))
    alerts = apps.read_alerts(spark, f"{work}/alerts")
    got = sorted(r.event_id for r in alerts.collect())
    want = sorted(r.event_id for r in C.abandoned_checkouts(
        valid_events(raw_frame(spark, FIRST + SECOND + HEARTBEAT)), timeout="30 seconds").collect())
    assert got == want == ["c2", "c3", "c5"]
    messages = sinks.read_messages(spark, f"{work}/messages", apps.ALERTS_TOPIC).collect()
    assert sorted(m.key for m in messages) == ["2", "3", "5"]


def test_interval_anti_join_stream_matches_batch(spark):
    work = tempfile.mkdtemp(prefix="stream-anti-")
    values = FIRST + SECOND + HEARTBEAT
    _drop_file(spark, f"{work}/inbox", "a", values)
    stream = jobs.unmatched_checkouts_stream(_stream(spark, f"{work}/inbox/*"), window="10 seconds",
                                             lateness="1 hour")
    sinks.start_append(stream, f"{work}/out", f"{work}/cp", ONCE).awaitTermination()
    got = sorted(r.event_id for r in spark.read.parquet(f"{work}/out").collect())
    want = sorted(r.event_id for r in C.unmatched_checkouts(valid_events(raw_frame(spark, values))).collect())
    assert got == want


def test_only_anchors_of_an_anti_join_lose_their_copies(spark):
    work = tempfile.mkdtemp(prefix="stream-copies-")
    _drop_file(spark, f"{work}/inbox", "a", [*FIRST, *FIRST, event("p2", "purchase", 7, user_id=2), event("p2", "purchase", 7, user_id=2)])
    _drop_file(spark, f"{work}/inbox", "b", HEARTBEAT)
    stream = jobs.unmatched_checkouts_stream(_stream(spark, f"{work}/inbox/*"), window="10 seconds", lateness="1 hour")
    assert stream._jdf.queryExecution().analyzed().toString().count("DeduplicateWithinWatermark") == 1
    sinks.start_append(stream, f"{work}/out", f"{work}/cp", ONCE).awaitTermination()
    assert sorted(r.event_id for r in spark.read.parquet(f"{work}/out").collect()) == ["c1", "c3"]


def test_current_values_upserts(spark):
    work = tempfile.mkdtemp(prefix="stream-upsert-")
    schema = TABLE_SCHEMAS["sensor_readings"]
    import datetime as dt
    t0 = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    first = [("s1", "temperature", 1.0, t0), ("s1", "temperature", 2.0, t0 + dt.timedelta(seconds=5))]
    second = [("s1", "temperature", 0.5, t0 + dt.timedelta(seconds=1)),  # late, older: ignored
              ("s1", "pressure", None, t0), ("s2", "pressure", 990.0, t0)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{work}/in/a")
    def stream():
        return spark.readStream.schema(schema).parquet(f"{work}/in/*")

    sinks.start_upserts(jobs.current_value_stream(stream()), f"{work}/state", f"{work}/cp", ONCE).awaitTermination()
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(f"{work}/in/b")
    sinks.start_upserts(jobs.current_value_stream(stream()), f"{work}/state", f"{work}/cp", ONCE).awaitTermination()
    rows = {(r.sensor, r.metric): r.value for r in sinks.read_upserts(spark, f"{work}/state", ["sensor", "metric"])
            .collect()}
    assert rows == {("s1", "temperature"): 2.0, ("s2", "pressure"): 990.0}


def test_pending_deadline_uses_iso_instant(spark):
    rows = C.pending_checkouts(valid_events(raw_frame(spark, FIRST)), as_of=iso(110)).collect()
    assert [r.event_id for r in rows] == ["c3"]


def test_enrichment_runs_on_a_stream(spark, sf):
    from eventflow.operators.validate import parse_events
    from eventflow.sources.tables import read_table, read_table_stream
    work = tempfile.mkdtemp(prefix="stream-enrich-")
    events = parse_events(read_table_stream(spark, sf, "raw_events"))
    apps.start_enrichment(events, read_table(spark, sf, "user_profiles"), f"{work}/out", f"{work}/cp",
                          ONCE).awaitTermination()
    out = spark.read.parquet(f"{work}/out")
    assert out.count() == parse_events(read_table(spark, sf, "raw_events")).count()
    assert out.filter("country_code IS NOT NULL").count() > 0


def test_sensor_routing_on_streams(spark, sf):
    from eventflow.plans import stations
    from eventflow.sources.tables import read_table_stream
    work = tempfile.mkdtemp(prefix="stream-route-")
    apps.await_all(apps.start_sensor_routing(read_table_stream(spark, sf, "sensor_readings"), f"{work}/topics",
                                             f"{work}/cp", f"{work}/quarantine", ONCE))
    routed = spark.read.parquet(f"{work}/topics")
    assert routed.count() == stations.sensor_metric_routing(spark, sf).count()
    assert {r.topic for r in routed.select("topic").distinct().collect()} <= {
        f"sensor_{m}" for m in ("temperature", "air_humidity", "pressure", "wind_speed", "wind_direction",
                                "solar_radiation", "uv_index", "precipitation_rate", "soil_humidity")}
    assert spark.read.parquet(f"{work}/quarantine").filter("error = 'unknown_metric'").count() > 0
    apps.start_snapshot_routing(read_table_stream(spark, sf, "station_snapshots"), f"{work}/snap",
                                f"{work}/cp2", ONCE).awaitTermination()
    assert spark.read.parquet(f"{work}/snap").count() == stations.snapshot_metric_routing(spark, sf).count()


def test_ad_clicks_view_follows_landed_rows(spark, sf):
    from eventflow.plans import landing
    from eventflow.sources.tables import read_table_stream
    work = tempfile.mkdtemp(prefix="stream-clicks-")
    apps.start_ad_clicks_view(read_table_stream(spark, sf, "event_log"), f"{work}/out", f"{work}/cp",
                              ONCE).awaitTermination()
    assert spark.read.parquet(f"{work}/out").count() == landing.ad_clicks(spark, sf).count()


def test_profile_merge_keeps_newest(spark):
    import datetime as dt
    from eventflow.operators.customers import merge_profiles, write_profile_table
    from eventflow.schemas import TABLE_SCHEMAS
    t = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    later = t + dt.timedelta(days=1)
    current = spark.createDataFrame([(1, "a@x", "DE", "Berlin", "10.0.0.1", t, t),
                                     (2, "b@x", "FR", "Paris", "10.0.0.2", t, later)], TABLE_SCHEMAS["user_profiles"])
    updates = spark.createDataFrame([(1, "a@x", "DE", "Hamburg", "10.0.0.9", t, later),
                                     (2, "b@x", "FR", "Lyon", "10.0.0.8", t, t)], TABLE_SCHEMAS["user_profiles"])
    rows = {r.user_id: r.city for r in merge_profiles(current, updates).collect()}
    assert rows == {1: "Hamburg", 2: "Paris"}
    path = tempfile.mkdtemp(prefix="profiles-") + "/v2"
    write_profile_table(current, updates, path)
    assert spark.read.parquet(path).count() == 2


def test_every_event_type_advances_event_time(spark):
    """A late ad click alone moves the watermark, so a checkout's alert is not held back
    until the next checkout or purchase arrives."""
    work = tempfile.mkdtemp(prefix="stream-watermark-")
    inbox = f"{work}/inbox"
    _drop_file(spark, inbox, "a", [event("c9", "checkout_start", 0, user_id=9)])
    args = dict(alerts_path=f"{work}/alerts", destination=f"{work}/messages", checkpoint=f"{work}/cp",
                timeout="30 seconds", lateness="1 hour", trigger=ONCE)
    apps.await_all(apps.start_abandoned_checkout_alerts(_stream(spark, f"{inbox}/*"), **args))
    _drop_file(spark, inbox, "b", [event("k9", "ad_click", 7200, user_id=10)])
    apps.await_all(apps.start_abandoned_checkout_alerts(_stream(spark, f"{inbox}/*"), **args))
    assert [r.event_id for r in apps.read_alerts(spark, f"{work}/alerts").collect()] == ["c9"]


def test_live_funnel_updates_windows_as_they_fill(spark):
    work = tempfile.mkdtemp(prefix="stream-funnel-")
    inbox = f"{work}/inbox"
    _drop_file(spark, inbox, "a", [event("i1", "ad_impression", 0, tracking_id="x"),
                                   event("i2", "ad_impression", 60, tracking_id="y")])
    run = dict(path=f"{work}/state", checkpoint=f"{work}/cp", size="1 hour", lateness="2 hours", trigger=ONCE)
    apps.start_live_funnel(_stream(spark, f"{inbox}/*"), **run).awaitTermination()
    first = {r.step: r.events for r in apps.read_live_funnel(spark, f"{work}/state").collect()}
    assert first[1] == 2 and first[2] == 0
    _drop_file(spark, inbox, "b", [event("k1", "ad_click", 120, tracking_id="x")])
    apps.start_live_funnel(_stream(spark, f"{inbox}/*"), **run).awaitTermination()
    rows = {r.step: r for r in apps.read_live_funnel(spark, f"{work}/state").collect()}
    assert rows[1].events == 2 and rows[2].events == 1 and rows[2].ratio == 0.5 and rows[1].ratio is None


def test_replayed_batch_is_read_once(spark):
    work = tempfile.mkdtemp(prefix="batches-")
    rows = spark.createDataFrame([("k", "v1"), ("k", "v2")], "key string, value string")
    sinks.write_batch_output(rows, f"{work}/out", 0)
    sinks.write_batch_output(rows, f"{work}/out", 0)
    sinks.write_batch_output(rows.limit(1), f"{work}/out", 1)
    assert sinks.read_batches(spark, f"{work}/out").count() == 3


def test_topology_branches_survive_restart(spark):
    work = tempfile.mkdtemp(prefix="stream-topology-")
    inbox, root = f"{work}/inbox", f"{work}/out"
    for name, values in (("a", [*FIRST, "not json"]), ("b", SECOND), ("c", HEARTBEAT)):
        _drop_file(spark, inbox, name, values)
        apps.await_all(apps.start_event_topology(_stream(spark, f"{inbox}/*"), root, f"{work}/cp", lateness="1 hour",
                                                 trigger=ONCE))
    n_json = len(FIRST + SECOND + HEARTBEAT)
    assert apps.read_topology_branch(spark, root, "tap").count() == n_json + 1
    table = apps.read_topology_branch(spark, root, "event_table")
    assert table.count() == n_json and "event_date" in table.columns
    assert sinks.read_messages(spark, f"{root}/messages", apps.FLATTENED_TOPIC).count() == n_json
    assert sorted(r.event_id for r in apps.read_alerts(spark, f"{root}/alerts").collect()) == ["c2", "c3", "c5"]


def test_batch_and_stream_publish_the_same_readings(spark, sf):
    from eventflow.sources.tables import read_table, read_table_stream
    work = tempfile.mkdtemp(prefix="publish-readings-")
    apps.publish_readings(read_table(spark, sf, "sensor_readings"), f"{work}/batch")
    apps.await_all(apps.start_sensor_routing(read_table_stream(spark, sf, "sensor_readings"), f"{work}/stream", f"{work}/cp",
                                             f"{work}/quarantine", ONCE))
    batch, stream = (spark.read.parquet(f"{work}/{kind}").select("key", "value", "topic") for kind in ("batch", "stream"))
    assert batch.count() > 0 and batch.exceptAll(stream).isEmpty() and stream.exceptAll(batch).isEmpty()


def test_kafka_records_become_raw_events(spark):
    from eventflow.sources.tables import as_raw_events
    records = spark.sql("""SELECT X'6b' AS key, X'7b7d' AS value, 'user-events' AS topic, 3 AS partition, 7L AS offset,
                           TIMESTAMP'2025-01-01 00:00:00' AS timestamp, 0 AS timestampType""")
    raw = as_raw_events(records)
    assert [(f.name, f.dataType) for f in raw.schema] == [(f.name, f.dataType) for f in spark.createDataFrame(
        [], TABLE_SCHEMAS["raw_events"]).schema]
    assert (raw.first().key, raw.first().value) == ("k", "{}")
