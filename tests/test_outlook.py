"""Weather periods, forecasts and cart offers against direct computations; all readings and carts here are made up."""

import datetime as dt
import json
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from eventflow.operators.forecasts import forecast_errors, station_forecasts
from eventflow.operators.recommend import cart_offer_rules
from eventflow.operators.sensors import danger_messages, dangerous_periods
from eventflow.plans import models, stations
from eventflow.plans.reference_sql import with_events

DAY0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
READING = "sensor STRING, metric STRING, value DOUBLE, ts TIMESTAMP"


def readings(spark, rows):
    return spark.createDataFrame([(s, m, v, DAY0 + dt.timedelta(minutes=t)) for s, m, v, t in rows], READING)


def test_periods_do_not_flicker(spark):
    values = [9.0, 7.0, 8.0, 12.0, 5.5, 5.0, 4.0, 7.9, None, float("nan"), 8.0, 6.0]
    rows = [("a", "wind_speed", v, 7 * i) for i, v in enumerate(values)]
    rows += rows[:4] + [("a", "wind_speed", 1.0, 21), ("a", "temperature", 50.0, 0), ("b", "wind_speed", 2.0, 0)]
    periods = dangerous_periods(readings(spark, rows), {"wind_speed": (8, 5)})
    got = sorted(((r.started_at, r.ended_at, r.peak) for r in periods.selectExpr(
        "unix_micros(started_at) DIV 60000000 - 29013120 AS started_at", "unix_micros(ended_at) DIV 60000000 - 29013120 AS ended_at",
        "peak").collect()), key=lambda r: r[0])
    assert got == [(0, 35, 12.0), (70, None, 8.0)]
    messages = [json.loads(r.value) for r in danger_messages(periods).collect()]
    assert Counter(m["change"] for m in messages) == {"begins": 2, "ends": 1}
    assert [m.get("peak") for m in messages if m["change"] == "ends"] == [12.0]


def test_forecasts_follow_the_daily_course(spark):
    """Temperature follows the hour; humidity depends on chance alone; station c has one reading."""
    rows = []
    for minute in range(0, 11 * 1440, 10):
        chance = minute * 7919 % 101 / 101
        rows += [("a", "temperature", 10.0 + minute % 1440 // 60 + chance, minute), ("b", "air_humidity", 100 * chance, minute)]
    rows += [("c", "pressure", 1000.0, 5), ("c", "pressure", float("inf"), 6), ("c", "pressure", None, 7), ("c", "dew", 1.0, 8)]
    table, as_of = readings(spark, rows), DAY0 + dt.timedelta(days=10)
    got = defaultdict(list)
    for r in station_forecasts(table, as_of).orderBy("hour_start").collect():
        assert r.low <= r.forecast <= r.high
        got[r.sensor].append(r.forecast)
    assert {s: len(f) for s, f in got.items()} == {"a": 24, "b": 24, "c": 24}
    assert all(abs(f - (10.5 + hour)) < 0.6 for hour, f in enumerate(got["a"]))
    assert max(got["b"]) - min(got["b"]) < 10 and set(got["c"]) == {1000.0}
    errors = {r.metric: r for r in forecast_errors(table, as_of).collect()}
    assert errors["temperature"].error < 0.1 * errors["temperature"].mean_error
    assert errors["air_humidity"].error < 1.05 * errors["air_humidity"].mean_error
    assert all(0.7 <= r.in_range <= 0.9 for r in errors.values())
    past = table.filter(f"ts < timestamp '{as_of.isoformat()}'")
    assert set(station_forecasts(past, as_of).collect()) == set(station_forecasts(table, as_of).collect())
    assert station_forecasts(table.limit(0), as_of).count() == 0


def test_forecasts_of_given_stations(spark, sf):
    errors = stations.station_forecast_errors(spark, sf).collect()
    assert len(errors) == 9 and stations.station_forecasts(spark, sf).filter("forecast IS NULL OR isnan(forecast)").count() == 0
    assert sum(r.error / r.mean_error for r in errors) < 1.05 * 9


def rules_of(baskets, least):
    """Counts every subset of every basket."""
    held = Counter(frozenset(c) for b in baskets for n in range(1, len(b) + 1) for c in combinations(sorted(b), n))
    return {(tuple(sorted(s - {offer})), offer): (n, n / held[s - {offer}], n * len(baskets) / held[s - {offer}] / held[frozenset([offer])])
            for s, n in held.items() if len(s) > 1 and n >= least for offer in s}


def check_rules(rules, baskets, least):
    got = {(tuple(r.products), r.offer): (r.baskets, r.confidence, r.lift) for r in rules.collect()}
    want = rules_of(baskets, least)
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_cart_offers(spark, sf, duck):
    carts = [set("ab"), set("ab"), set("ab"), set("a"), set("bcd"), set("bcd"), set("é")]
    added = spark.createDataFrame([(str(i), p) for i, c in enumerate(carts) for p in [*c, *c]], "tracking_id STRING, product_id STRING")
    for least in (1, 2, 3, 8):
        check_rules(cart_offer_rules(added, least), carts, least)
    assert cart_offer_rules(added.limit(0), 3).count() == 0
    given = defaultdict(set)
    for journey, product in duck.sql(with_events("SELECT tracking_id, product_id FROM valid "
                                                 "WHERE event_type = 'add_to_cart' AND tracking_id IS NOT NULL")).fetchall():
        given[journey].add(product)
    check_rules(models.cart_offer_rules(spark, sf), list(given.values()), 3)
