"""Bursts by state against all windows of events. Times are made up for the test."""

import random
from collections import defaultdict

from eventflow.operators.validate import valid_events
from eventflow.schemas import TABLE_SCHEMAS
from eventflow.sources import sinks
from eventflow.streaming.bursts import Progress, burst_stream, burst_windows, read_on
from fixtures import BASE, event, raw_frame


def incidents(times, n, within):
    """Merges every window of ``n`` events that is short enough with the one before, if they share an event."""
    times, found = sorted(times), []
    for i in range(len(times) - n + 1):
        if times[i + n - 1] - times[i] <= within:
            if found and i <= found[-1][1]:
                found[-1][1] = i + n - 1
            else:
                found.append([i, i + n - 1])
    return [(times[a], times[b], b - a + 1) for a, b in found]


def test_any_arrival_order_gives_the_same_incidents():
    random.seed(4)
    for n, within in ((1, 5), (2, 5), (3, 20), (6, 40)):
        for _ in range(60):
            times = [random.randrange(1, 600) for _ in range(random.randrange(80))]
            arrivals = sorted((ts + random.randrange(50), ts) for ts in times)
            progress, found, now = Progress(), [], 0
            while arrivals or now < 2000:
                size = random.randrange(1, 9)
                batch, arrivals = arrivals[:size], arrivals[size:]
                progress, ended = read_on(progress, [ts for _, ts in batch], now, n, within)
                found += ended
                now = max(now, batch[-1][0] - 50) if batch else 10_000
            progress, ended = read_on(progress, [], now, n, within)
            assert found + ended == incidents(times, n, within)
            assert progress.waiting == progress.recent == [] and not progress.events


def test_only_windows_with_a_burst_are_read_one_by_one(spark):
    rules = {"add_to_cart": (3, "5 seconds"), "purchase": (2, "5 seconds")}
    events = [event(f"slow{i}", "add_to_cart", 6 * i, user_id=i % 50) for i in range(200)]
    events += [event(f"many{i}", "add_to_cart", 3 * i, user_id=100) for i in range(100)]
    events += [event(f"fast{i}", "add_to_cart", 17 + 2.5 * i, user_id=101) for i in range(3)]
    events += [event(f"pair{i}", "purchase", 1000 + i, user_id=102) for i in range(2)]
    found = burst_windows(valid_events(raw_frame(spark, events)), rules).select("user_id", "event_type", "times").collect()
    assert {(row.user_id, row.event_type, len(row.times)) for row in found} == {(101, "add_to_cart", 3), (102, "purchase", 2)}


def test_stream_joins_windows_and_survives_restarts(spark, tmp_path):
    random.seed(7)
    rules, limits = {"add_to_cart": (3, "5 seconds"), "purchase": (2, "20 seconds")}, {"add_to_cart": (3, 5), "purchase": (2, 20)}
    times = {(1, "purchase"): list(range(0, 600, 15)), (2, "add_to_cart"): [79, 80, 81, 81, 81, 86, 159, 160, 164, 170],
             (9, "add_to_cart"): [1, 2, 3, 300, 301, 302]}
    for user in range(3, 9):
        times[user, "add_to_cart"] = [random.randrange(600) for _ in range(150)]
        times[user, "purchase"] = [random.randrange(600) for _ in range(25)]
    files = defaultdict(list)
    for (user, kind), seconds in times.items():
        for i, second in enumerate(seconds):
            late = second + random.randrange(50)
            files["a" if late < 300 else "b"].append(event(f"{user}-{kind}-{i}", kind, second, user_id=user))
    files["b"] += files["b"][:20]  # delivered twice
    files["c"] = [event("last", "purchase", 10 ** 7, user_id=-1)]
    written = 0
    for name, values in files.items():
        raw_frame(spark, values).coalesce(1).write.parquet(f"{tmp_path}/inbox/{name}")
        raw = spark.readStream.schema(TABLE_SCHEMAS["raw_events"]).parquet(f"{tmp_path}/inbox/*")
        sinks.start_append(burst_stream(raw, rules, "60 seconds"), f"{tmp_path}/out", f"{tmp_path}/state", {"availableNow": True}).awaitTermination()
        rows = spark.read.parquet(f"{tmp_path}/out").selectExpr("user_id", "event_type", "unix_micros(started_at)", "unix_micros(ended_at)", "events").collect()
        assert len(rows) > written or name == "c"
        written = len(rows)
    start = int(BASE.timestamp())
    want = sorted((*key, (start + a) * 10 ** 6, (start + b) * 10 ** 6, n) for key, seconds in times.items() for a, b, n in incidents(seconds, *limits[key[1]]))
    assert sorted(map(tuple, rows)) == want
    assert (1, "purchase", start * 10 ** 6, (start + 585) * 10 ** 6, 40) in want
