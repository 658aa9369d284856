"""The SQL comparisons on the table copy with nulls and repeated rows and keys,
error bounds of the approximate queries, and the encode/decode law."""

import json
import os

import duckdb
import pytest

from compare import assert_same_rows, duck_rows
from eventflow.operators.encode import encode_events
from eventflow.operators.validate import valid_events, validate_events
from eventflow.plans import events, journeys, stations
from eventflow.sources.tables import read_raw_events
from test_customers_sql import CASES as CUSTOMER_CASES
from test_events_sql import CASES as EVENT_CASES
from test_journeys_sql import CASES as JOURNEY_CASES
from test_landing import CASES as LANDING_CASES
from test_stations_sql import CASES as STATION_CASES

ALL_CASES = EVENT_CASES + JOURNEY_CASES + CUSTOMER_CASES + STATION_CASES + LANDING_CASES


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def duck_odd(odd):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in ("raw_events", "event_log", "user_profiles", "sensor_readings", "station_snapshots",
                 "alert_responses", "forecast_responses"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{odd}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name,query,sql", ALL_CASES, ids=[c[0] for c in ALL_CASES])
def test_odd_tables(spark, odd, duck_odd, name, query, sql):
    assert_same_rows(query(spark, odd), duck_odd, sql, name)


def _rank_ok(values, q, fraction, tolerance=0.01):
    ordered = sorted(values)
    n = len(ordered)
    ranks = [i + 1 for i, v in enumerate(ordered) if abs(v - q) <= 1e-6 * max(1.0, abs(q))]
    return any(abs(r - fraction * n) <= tolerance * n + 1 for r in ranks)


def test_latency_quantiles_within_rank_error(spark, sf, duck):
    got = {r.payment_method: r for r in events.checkout_purchase_latency_quantiles(spark, sf).collect()}
    pairs = duck_rows(duck, events.with_events("""
        WITH s AS (SELECT *, lag(event_type) OVER w AS pt, lag(ts) OVER w AS pts FROM valid
                   WHERE event_type IN ('checkout_start', 'purchase')
                   WINDOW w AS (PARTITION BY user_id ORDER BY ts,
                                CASE WHEN event_type = 'checkout_start' THEN 0 ELSE 1 END, event_id))
        SELECT payment_method, (epoch_us(ts) - epoch_us(pts)) / 1e6 FROM s
        WHERE event_type = 'purchase' AND pt = 'checkout_start'"""))
    by_method = {}
    for method, latency in pairs:
        by_method.setdefault(method, []).append(latency)
    assert set(got) == set(by_method)
    for method, values in by_method.items():
        row = got[method]
        assert row.pairs == len(values)
        for q, f in ((row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99)):
            assert _rank_ok(values, q, f), (method, q, f)


def test_sensor_quantiles_within_rank_error(spark, sf, duck):
    got = stations.sensor_value_quantiles(spark, sf).collect()
    values = {}
    for sensor, metric, value in duck.sql(f"""
            SELECT sensor, metric, value FROM sensor_readings
            WHERE metric IN ({stations._METRIC_LIST}) AND value IS NOT NULL""").fetchall():
        values.setdefault((sensor, metric), []).append(value)
    assert len(got) == len(values)
    for r in got:
        group = values[(r.sensor, r.metric)]
        assert r.readings == len(group)
        for q, f in ((r.p05, 0.05), (r.p50, 0.5), (r.p95, 0.95)):
            assert _rank_ok(group, q, f)


def test_approx_daily_unique_users_close(spark, sf, duck):
    exact = {(d, c): u for d, c, *_rest, u, _ctr in duck_rows(duck, journeys.DAILY_CAMPAIGN_REPORT_SQL)}
    got = {(r.day, r.campaign_id): r.users_estimate
           for r in journeys.approx_daily_unique_users(spark, sf).collect()}
    assert set(got) == set(exact)
    for key, users in exact.items():
        assert abs(got[key] - users) <= max(1, 0.05 * users)


def test_approx_top_carted_products(spark, sf, duck):
    counts = dict(duck.sql(events.with_events(
        "SELECT product_id, count(*) FROM valid WHERE event_type = 'add_to_cart' GROUP BY 1")).fetchall())
    n = sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[19]
    got = {r.product_id: r.adds_estimate for r in journeys.approx_top_carted_products(spark, sf).collect()}
    assert len(got) <= 20
    for product, estimate in got.items():
        assert abs(estimate - counts[product]) <= 0.001 * n
        assert counts[product] >= kth - 0.002 * n
    for product, c in counts.items():
        if c > kth + 0.002 * n:
            assert product in got


def test_encode_then_decode_is_identity(spark, sf):
    typed = valid_events(read_raw_events(spark, sf))
    encoded = encode_events(typed).select("event_id", "value")
    raw = encoded.selectExpr("'user-events' AS topic", "0 AS partition", "CAST(0 AS BIGINT) AS offset",
                             "CAST(NULL AS TIMESTAMP) AS kafka_ts", "CAST(NULL AS STRING) AS key", "value")
    decoded = validate_events(raw)
    assert decoded.filter("error IS NOT NULL").count() == 0
    cols = list(typed.columns)
    assert sorted(map(tuple, decoded.select(*cols).collect()), key=str) == \
        sorted(map(tuple, typed.select(*cols).collect()), key=str)


def test_encoded_messages_have_only_their_type_keys(spark, sf):
    rows = events.encode_events(spark, sf).limit(200).collect()
    for r in rows:
        obj = json.loads(r.value)
        assert obj["event_id"] == r.event_id
        assert None not in obj.values()
