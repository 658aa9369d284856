"""Merged history, corrected times, delivery delays and linked accounts. All rows are made up for the test."""

import datetime as dt
import json
import math
from collections import defaultdict

from fixtures import BASE, event, raw_frame
from eventflow.operators import customers as U
from eventflow.operators import envelope as E
from eventflow.operators.quality import delivery_latency_report
from eventflow.operators.validate import correct_event_times, validate_events
from eventflow.plans import customers, landing

STORED = "user_id long, event_id string, tracking_id string, timestamp string, event_type string, event_data string"


def test_merge_keeps_the_table_and_the_first_arrival(spark):
    table = spark.createDataFrame([(1, "a", "t", "x", "odd", '{"k":1}')] * 2, STORED)
    raw = raw_frame(spark, [event("a", "purchase", 5), '{"event_id":"b"}', event("b", "purchase", 6), "no json", None,
                            '{"event_id":""}', '{"user_id":4}', "[1]", '{"event_id":"c","n":{"m":[1,null]}}'])
    merged = E.merge_events(table, raw)
    rows = {r.event_id: tuple(r) for r in merged.collect()}
    assert rows.pop("c")[:5] == (0, "c", "", "", "")
    assert rows == {"a": (1, "a", "t", "x", "odd", '{"k":1}'), "b": (0, "b", "", "", "", "{}")}
    assert sorted(map(tuple, E.merge_events(merged, raw).collect())) == sorted(map(tuple, merged.collect()))
    assert sorted(r.offset for r in E.unmergeable_records(raw).collect()) == [3, 4, 5, 6, 7]


def test_merged_history_holds_every_event_once(spark, sf, duck):
    merged = landing.merged_event_history(spark, sf)
    assert merged.count() == merged.select("event_id").distinct().count()
    stored = duck.sql("SELECT count(DISTINCT event_id) AS n FROM event_log").fetchall()[0][0]
    table = spark.read.parquet(f"{sf}/event_log.parquet")
    assert merged.join(table, merged.columns, "left_semi").count() == stored


def test_corrected_times(spark):
    local = json.dumps({**json.loads(event("a", "purchase", 0)), "timestamp": "2025-03-10T22:15:00.123456Z", "extra": {"n": 1.5}})
    right = json.dumps({**json.loads(event("b", "purchase", 0)), "timestamp": "2025-03-10T22:15:00-03:00"})
    raw = raw_frame(spark, [local, right, "{}"])
    rows = {r.event_id: r for r in correct_event_times(raw).collect()}
    assert json.loads(rows["a"].value) == {**json.loads(local), "timestamp": json.loads(rows["a"].value)["timestamp"]}
    assert rows["b"].value == right and len(rows) == 2
    read = {r.event_id: r.micros for r in validate_events(raw_frame(spark, [r.value for r in rows.values()]))
            .selectExpr("event_id", "unix_micros(ts) AS micros").collect()}
    true = dt.datetime(2025, 3, 11, 1, 15, tzinfo=dt.timezone.utc)
    assert read == {"a": int(true.timestamp()) * 10 ** 6 + 123456, "b": int(true.timestamp()) * 10 ** 6}
    unchanged = correct_event_times(raw, "UTC").selectExpr("event_id", "ts").collect()
    assert sorted(map(tuple, unchanged)) == sorted(map(tuple, validate_events(raw).filter("error IS NULL")
                                                       .select("event_id", "ts").collect()))


def test_delivery_latency(spark):
    raw = raw_frame(spark, [event(str(i), "purchase", i - i % 7) for i in range(4000)])
    rows = delivery_latency_report(raw.unionByName(raw)).orderBy("hour_start").collect()
    assert [r.records for r in rows] == [3600, 400] and {r.peak_per_second for r in rows} == {1}
    for row, hour in zip(rows, (range(3600), range(3600, 4000))):
        delays = sorted(i % 7 for i in hour)
        assert math.isclose(row.mean_latency, sum(delays) / len(delays)) and row.max_latency == 6
        for q, got in ((0.95, row.p95_latency), (0.99, row.p99_latency)):
            n = len(delays)
            assert delays[max(1, math.floor((q - 0.005) * n)) - 1] <= got <= delays[min(n, math.ceil((q + 0.005) * n)) - 1]


def brute_force_groups(profiles):
    """user_id: (group_id, members), by merging sets of users value by value."""
    holders = defaultdict(set)
    for p in profiles:
        for kind, value in (("ip", p.ip_address), ("email", (p.email or "").strip(" ").lower())):
            if value and value.strip(" "):
                holders[kind, value].add(p.user_id)
    groups = []
    for users in holders.values():
        joined = [g for g in groups if g & users]
        groups = [g for g in groups if not g & users] + [set(users).union(*joined)]
    return {u: (min(g), len(g)) for g in groups if len(g) > 1 for u in g}


def test_linked_accounts(spark, sf):
    rows = [(1, "A@x.org ", "ip1"), (2, "a@x.org", "ip2"), (3, None, "ip2"), (4, "", " "), (5, "", " "), (6, None, None),
            (9, "z", "ip9"), (8, "y", "ip9"), (8, "y", "ip9"), (7, "w", "IP9")]
    made = spark.createDataFrame(rows, "user_id long, email string, ip_address string")
    for profiles, linked in ((made, U.linked_accounts(made)),
                             (spark.read.parquet(f"{sf}/user_profiles.parquet"), customers.linked_accounts(spark, sf))):
        got = [tuple(r) for r in linked.collect()]
        want = brute_force_groups(profiles.select("user_id", "email", "ip_address").distinct().collect())
        assert sorted(got) == sorted((u, *g) for u, g in want.items())
