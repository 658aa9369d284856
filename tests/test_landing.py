"""Landing, refined view and quality reports."""

import json

import pytest

from compare import assert_same_rows
from eventflow.plans import landing as L
from eventflow.schemas import ENVELOPE_KEYS

CASES = [
    ("ad_clicks", L.ad_clicks, L.AD_CLICKS_SQL),
    ("validation_error_summary", L.validation_error_summary, L.VALIDATION_ERROR_SUMMARY_SQL),
    ("event_log_quality_report", L.event_log_quality_report, L.EVENT_LOG_QUALITY_REPORT_SQL),
    ("duplicate_events", L.duplicate_events, L.DUPLICATE_EVENTS_SQL),
    ("late_events", L.late_events, L.LATE_EVENTS_SQL),
    ("raw_event_tap", L.raw_event_tap, L.RAW_EVENT_TAP_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf, duck, name, query, sql):
    assert_same_rows(query(spark, sf), duck, sql, name)


def _objects(values):
    out = []
    for v in values:
        if v is None:
            continue
        try:
            obj = json.loads(v, object_pairs_hook=lambda pairs: (
                None if len({k for k, _ in pairs}) < len(pairs) else dict(pairs)))
        except ValueError:
            continue
        if isinstance(obj, dict):
            out.append(obj)
    return out


def test_envelopes_lose_no_key(spark, sf, duck):
    """Every JSON-object record gives one envelope whose columns and event_data hold all its keys."""
    values = [r[0] for r in duck.sql("SELECT value FROM raw_events").fetchall()]
    expected = []
    for obj in _objects(values):
        data = {k: v for k, v in obj.items() if k not in ENVELOPE_KEYS}
        expected.append((obj.get("event_id") if isinstance(obj.get("event_id"), str) else None,
                         json.dumps(data, sort_keys=True)))
    got = [(r.event_id, json.dumps(json.loads(r.event_data), sort_keys=True))
           for r in L.flattened_events(spark, sf).select("event_id", "event_data").collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_backfill_partitions_and_orders(spark, sf):
    table = L.event_table_backfill(spark, sf)
    flat = L.flattened_events(spark, sf)
    assert table.count() == flat.count()
    bad = table.filter("event_date IS NOT NULL AND event_date <> to_date(ts)").count()
    assert bad == 0
    assert table.filter("ts IS NULL").count() == table.filter("event_date IS NULL").count()


def test_flattened_messages_read_back(spark, sf):
    from eventflow.operators.envelope import ENVELOPE_COLUMNS, flatten_events, read_flattened
    from eventflow.sources.tables import read_raw_events
    from eventflow.streaming.jobs import envelope_messages
    envelopes = flatten_events(read_raw_events(spark, sf), keep=("key",))
    back = read_flattened(envelope_messages(envelopes))
    cols = [c for c in ENVELOPE_COLUMNS if c != "event_data"]
    assert sorted(map(tuple, back.select(*cols).collect()), key=str) == \
        sorted(map(tuple, envelopes.select(*cols).collect()), key=str)
    got = sorted((r.event_id, json.dumps(json.loads(r.event_data), sort_keys=True))
                 for r in back.select("event_id", "event_data").collect() if r.event_id)
    want = sorted((r.event_id, json.dumps(json.loads(r.event_data), sort_keys=True))
                  for r in envelopes.select("event_id", "event_data").collect() if r.event_id)
    assert got == want


def test_typed_event_table_feeds_the_same_reports(spark, sf):
    import tempfile
    from eventflow.operators import checkout as C
    from eventflow.operators.validate import read_typed_events, valid_events, write_typed_events
    from eventflow.sources.tables import read_raw_events
    path = tempfile.mkdtemp(prefix="typed-") + "/events"
    write_typed_events(read_raw_events(spark, sf), path)
    staged = read_typed_events(spark, path)
    direct = valid_events(read_raw_events(spark, sf))
    assert staged.count() == direct.count()
    a = sorted(r.event_id for r in C.abandoned_checkouts(staged).collect())
    b = sorted(r.event_id for r in C.abandoned_checkouts(direct).collect())
    assert a == b


def test_alert_and_reminder_messages_are_written(spark, sf):
    import tempfile
    from eventflow.plans import journeys, stations
    from eventflow.sources.sinks import read_messages
    dest = tempfile.mkdtemp(prefix="messages-")
    reminders = journeys.cart_reminders(spark, sf, destination=dest)
    drops = journeys.dropoff_alerts(spark, sf, destination=dest)
    feed = stations.weather_alert_feed(spark, sf, destination=dest)
    assert read_messages(spark, dest, "cart-reminders").count() == reminders.count() > 0
    assert read_messages(spark, dest, "campaign-alerts").count() == drops.count() > 0
    alerts = read_messages(spark, dest, "weather-alerts").collect()
    assert len(alerts) == feed.count() > 0
    assert all(json.loads(m.value)["event"] in ("Hurricane Warning", "Tornado Warning") for m in alerts)


def test_routed_readings_and_quarantines(spark, sf):
    import tempfile
    from eventflow.plans import events, stations
    from eventflow.sources.sinks import read_messages
    dest = tempfile.mkdtemp(prefix="routed-")
    routed = stations.sensor_metric_routing(spark, sf, f"{dest}/readings", f"{dest}/unknown")
    wind = routed.filter("metric = 'wind_speed'")
    assert read_messages(spark, f"{dest}/readings", "sensor_wind_speed").count() == wind.count() > 0
    unknown = spark.read.parquet(f"{dest}/unknown")
    assert unknown.count() + routed.count() == stations._readings(spark, sf).count()
    assert stations.snapshot_metric_routing(spark, sf, f"{dest}/snapshots").count() == spark.read.parquet(f"{dest}/snapshots").count()
    validated = events.validate_events(spark, sf, f"{dest}/invalid")
    invalid = spark.read.parquet(f"{dest}/invalid")
    assert invalid.count() == validated.filter("error IS NOT NULL").count() > 0 and "value" in invalid.columns


def test_profiles_merge_into_the_stored_table(spark, sf):
    import tempfile
    from eventflow.plans import customers
    work = tempfile.mkdtemp(prefix="profiles-")
    first = customers.current_user_profiles(spark, sf, target=f"{work}/1")
    newer = first.limit(3).selectExpr("* EXCEPT (city, updated_at)", "'Moved' AS city", "updated_at + INTERVAL 1 DAY AS updated_at")
    older = first.limit(1).selectExpr("* EXCEPT (user_id, updated_at)", "-5L AS user_id", "updated_at - INTERVAL 1 DAY AS updated_at")
    newer.unionByName(older).write.parquet(f"{work}/stored")
    merged = customers.current_user_profiles(spark, sf, f"{work}/stored", f"{work}/2")
    assert merged.count() == first.count() + 1 and merged.filter("city = 'Moved'").count() == 3
    again = customers.current_user_profiles(spark, sf, f"{work}/2", f"{work}/3")
    assert again.exceptAll(merged).isEmpty() and again.count() == merged.count()
