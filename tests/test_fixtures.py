"""Hand-derived cases: validation edge cases, checkout timelines and rule boundaries.

Every record here is made up for the test.
"""

import json

import pytest

from fixtures import event, iso, raw_frame
from eventflow.operators import checkout as C
from eventflow.operators import customers as U
from eventflow.operators import journeys as J
from eventflow.operators.validate import valid_events, validate_events

E4 = {"event_id": "e4", "timestamp": "2025-01-01T00:00:03Z", "user_id": 1, "event_type": "add_to_cart",
      "tracking_id": "t1", "product_id": "p1"}
E5 = {"event_id": "e5", "timestamp": "2025-01-01T00:00:04Z", "user_id": 1, "event_type": "checkout_start",
      "tracking_id": "t1", "cart_items": ["p1"], "email": "u1@example.com"}
E6 = {"event_id": "e6", "timestamp": "2025-01-01T00:00:05Z", "user_id": 1, "event_type": "purchase",
      "tracking_id": "t1", "order_id": "o1", "payment_method": "paypal"}


def _with(base, **changes):
    out = dict(base)
    for k, v in changes.items():
        if v is _DROP:
            out.pop(k, None)
        else:
            out[k] = v
    return json.dumps(out)


_DROP = object()

VALIDATION_CASES = [
    ("{bad", "malformed_json"),
    (None, "malformed_json"),
    ('{"event_id": "x", "event_id": "y"}', "malformed_json"),
    ("[1]", "not_an_object"),
    (_with(E4, event_type="refund"), "unknown_event_type"),
    (_with(E4, event_type=_DROP), "unknown_event_type"),
    (_with(E4, event_type=" add_to_cart "), "unknown_event_type"),
    (_with(E4, event_type="Add_To_Cart"), "unknown_event_type"),
    (_with(E4, product_id=_DROP), "invalid_field"),
    (_with(E4, product_id=7), "invalid_field"),
    (_with(E4, user_id="1"), "invalid_field"),
    (_with(E4, user_id=1.5), "invalid_field"),
    (_with(E4, user_id=12345678901234567890), "invalid_field"),
    (_with(E4, tracking_id=5), "invalid_field"),
    (_with(E5, cart_items=["p1", None]), "invalid_field"),
    (_with(E5, cart_items=[1]), "invalid_field"),
    (_with(E5, email=3), "invalid_field"),
    (_with(E5, timestamp="2025-01-01"), "invalid_timestamp"),
    (_with(E5, timestamp="2025-01-01 00:00:04"), "invalid_timestamp"),
    (_with(E5, timestamp="2025-13-01T00:00:04Z"), "invalid_timestamp"),
    (_with(E5, cart_items=[]), None),
    (_with(E5, email=_DROP), None),
    (_with(E5, email=None), None),
    (_with(E6, tracking_id=_DROP, payment_method=_DROP), None),
    (_with(E6, user_id=2147483648), None),
    (_with(E6, event_data=3), None),
    (_with(E6, timestamp="2025-01-01T00:00:05+05:30"), None),
]


@pytest.mark.parametrize("value,error", VALIDATION_CASES)
def test_validation_error(spark, value, error):
    row = validate_events(raw_frame(spark, [value])).collect()[0]
    assert row.error == error
    if error is None:
        assert row.event_id is not None and row.ts is not None
    else:
        assert row.event_id is None and row.ts is None


def test_typed_columns_of_valid_events(spark):
    rows = {r.event_id: r for r in validate_events(raw_frame(spark, [
        _with(E5, cart_items=[]), _with(E6, tracking_id=_DROP, user_id=2147483648)])).collect()}
    assert rows["e5"].cart_items == [] and rows["e5"].email == "u1@example.com" and rows["e5"].order_id is None
    assert rows["e6"].tracking_id is None and rows["e6"].user_id == 2147483648
    assert rows["e6"].payment_method == "paypal" and rows["e6"].cart_items is None


# Checkout timelines: C<s> is a checkout and P<s> a purchase s seconds after the base instant.
TIMELINES = {
    1: "C0", 2: "C0 P5", 3: "C0 P10", 4: "C0 P11", 5: "C0 P30", 6: "C0 P40", 7: "P0 C5", 8: "C0 C20",
    9: "C0 C50", 10: "P0", 11: "C0 P0", 12: "C0 P3 P6", 13: "C95",
}
ABANDONED = {(1, 0), (6, 0), (7, 5), (8, 20), (9, 0), (9, 50)}
UNMATCHED = {(1, 0), (4, 0), (5, 0), (6, 0), (8, 0), (8, 20), (9, 0), (9, 50), (13, 95)}


def _timeline_events(spark):
    values = []
    for user, spec in TIMELINES.items():
        for token in spec.split():
            kind, sec = token[0], int(token[1:])
            etype = "checkout_start" if kind == "C" else "purchase"
            values.append(event(f"u{user}-{token}", etype, sec, user_id=user, tracking_id=f"t{user}"))
    return valid_events(raw_frame(spark, values))


def _key(row):
    return (row.user_id, int(row.event_id.split("-C")[1]))


def test_abandoned_checkouts_timelines(spark):
    events = _timeline_events(spark)
    got = {_key(r) for r in C.abandoned_checkouts(events, timeout="30 seconds", as_of=iso(100)).collect()}
    assert got == ABANDONED
    complete = {_key(r) for r in C.abandoned_checkouts(events, timeout="30 seconds").collect()}
    assert complete == ABANDONED | {(13, 95)}


def test_abandoned_checkouts_small_buckets(spark):
    """Bucket edges do not change the result."""
    events = _timeline_events(spark)
    got = {_key(r) for r in C.abandoned_checkouts(events, timeout="30 seconds", bucket_us=40_000_000).collect()}
    assert got == ABANDONED | {(13, 95)}


def test_unmatched_checkouts_timelines(spark):
    got = {_key(r) for r in C.unmatched_checkouts(_timeline_events(spark), window="10 seconds").collect()}
    assert got == UNMATCHED


def test_join_gives_two_rows_for_two_purchases(spark):
    rows = C.join_checkouts_purchases(_timeline_events(spark)).filter("user_id = 12").collect()
    assert sorted(r.purchase_event_id for r in rows) == ["u12-P3", "u12-P6"]


def test_pending_checkouts_timelines(spark):
    rows = C.pending_checkouts(_timeline_events(spark), as_of=iso(100), timeout="30 seconds").collect()
    assert [(r.user_id, r.event_id) for r in rows] == [(13, "u13-C95")]


def _adds(spark, n, span_seconds, etype="add_to_cart"):
    step = span_seconds / (n - 1)
    return valid_events(raw_frame(spark, [event(f"a{i}", etype, 100 + i * step) for i in range(n)]))


def test_cart_velocity_boundary(spark):
    assert [r.event_id for r in U.cart_velocity(_adds(spark, 10, 5.0)).collect()] == ["a9"]
    assert U.cart_velocity(_adds(spark, 10, 5.000001)).count() == 0


def test_purchase_velocity_boundary(spark):
    assert [r.event_id for r in U.purchase_velocity(_adds(spark, 50, 9.8, "purchase")).collect()] == ["a49"]
    assert U.purchase_velocity(_adds(spark, 49, 9.8, "purchase")).count() == 0


def test_retargeting_wait_is_inclusive(spark):
    values = [event("k1", "ad_click", 0, user_id=1), event("p1", "purchase", 600, user_id=1),
              event("k2", "ad_click", 0, user_id=2), event("p2", "purchase", 601, user_id=2),
              event("k3", "ad_click", 10, user_id=3), event("p3", "purchase", 5, user_id=3)]
    got = {r.event_id for r in C.retargeting_candidates(valid_events(raw_frame(spark, values))).collect()}
    assert got == {"k2", "k3"}


def test_funnel_counts_never_rise(spark):
    steps = ["ad_impression", "ad_click", "landing_page_view", "add_to_cart", "checkout_start", "purchase"]
    values = [event(f"j{j}-{i}", steps[i], j * 100 + i, tracking_id=f"j{j}")
              for j in range(6) for i in range(j + 1)]
    rows = J.funnel_conversion(valid_events(raw_frame(spark, values))).orderBy("step").collect()
    assert [r.units for r in rows] == [6, 5, 4, 3, 2, 1]
    assert rows[0].conversion == 1.0 and rows[1].conversion == pytest.approx(5 / 6)


def test_cart_reminders(spark):
    values = ([event(f"a{i}", "add_to_cart", i, tracking_id="ja") for i in range(3)]
              + [event(f"b{i}", "add_to_cart", i, tracking_id="jb") for i in range(2)]
              + [event(f"c{i}", "add_to_cart", i, tracking_id="jc") for i in range(3)]
              + [event("cp", "purchase", 10, tracking_id="jc")])
    rows = J.cart_reminders(valid_events(raw_frame(spark, values))).collect()
    assert [(r.tracking_id, r.adds) for r in rows] == [("ja", 3)]


def test_budget_shares(spark):
    conversion = spark.createDataFrame([("x", 10000, 50, 0.005), ("y", 5000, 100, 0.02), ("z", 0, 0, None)],
                                       "campaign_id string, clicks bigint, purchases bigint, rate double")
    rows = {r.campaign_id: r for r in J.reallocate_budget(conversion, total=1000.0).collect()}
    assert set(rows) == {"x", "y"}
    assert rows["x"].share == pytest.approx(0.2) and rows["y"].share == pytest.approx(0.8)
    assert rows["y"].rank == 1 and rows["x"].budget == pytest.approx(200.0)


def test_publish_then_read_back_decodes_to_input(spark, sf):
    from eventflow.plans import events as P
    from eventflow.sources.tables import read_raw_events
    published = P.publish_events(spark, sf)
    raw = published.selectExpr("'user-events' AS topic", "0 AS partition", "CAST(0 AS BIGINT) AS offset",
                               "CAST(NULL AS TIMESTAMP) AS kafka_ts", "key", "value")
    decoded = validate_events(raw)
    assert decoded.filter("error IS NOT NULL").count() == 0
    typed = valid_events(read_raw_events(spark, sf))
    assert sorted(r.event_id for r in decoded.collect()) == sorted(r.event_id for r in typed.collect())
    keys = {r.value and json.loads(r.value)["event_id"]: r.key for r in published.collect()}
    assert all(keys[r.event_id] == r.tracking_id for r in typed.select("event_id", "tracking_id").collect())


def test_reminder_and_dropoff_messages(spark):
    values = [event(f"a{i}", "add_to_cart", i, tracking_id="ja", user_id=7) for i in range(3)]
    msgs = J.reminder_messages(J.cart_reminders(valid_events(raw_frame(spark, values)))).collect()
    assert [(m.key, json.loads(m.value)["tracking_id"]) for m in msgs] == [("7", "ja")]


def test_reading_normalisation_rules(spark):
    import datetime as dt
    from eventflow.operators.sensors import normalize_readings, quarantined_readings, route_readings
    from eventflow.schemas import TABLE_SCHEMAS
    t = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    rows = [("s", "temperature", -0.004, t), ("s", "pressure", 20.126, t), ("s", "uv_index", 2.675, t),
            ("s", "wind_direction", 365.0, t), ("s", "soil_humidity", None, t), ("s", "co2", 400.0, t)]
    df = spark.createDataFrame(rows, TABLE_SCHEMAS["sensor_readings"])
    routed = {r.metric: (r.value, r.topic) for r in route_readings(df).collect()}
    assert routed["temperature"] == (0.0, "sensor_temperature")
    assert routed["pressure"][0] == 20.13 and routed["uv_index"][0] == 2.68
    assert routed["wind_direction"][0] == 365.0 and routed["soil_humidity"][0] is None
    assert "co2" not in routed
    assert [r.metric for r in quarantined_readings(df).collect()] == ["co2"]
    wrapped = {r.metric: r.value for r in normalize_readings(
        df.union(spark.createDataFrame([("s", "wind_speed", -5.0, t)], TABLE_SCHEMAS["sensor_readings"])),
        circular=("wind_direction", "wind_speed")).collect()}
    assert wrapped["wind_direction"] == 5.0 and wrapped["wind_speed"] == 355.0
