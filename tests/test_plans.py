"""Physical plans: no pair explosion, pruned scans, and exact results with one hot key."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventflow.operators.sequence import (with_neighbor, with_next_within, with_range_count, with_running_totals,
                                          with_trailing_count)
from eventflow.plans import customers, events, journeys, landing, models, stations

BATCH_QUERIES = [
    events.validate_events, events.abandoned_checkouts, events.join_checkouts_purchases, events.unmatched_checkouts,
    events.retargeting_candidates, events.pending_checkouts, events.checkout_purchase_latency_quantiles,
    journeys.journey_summary, journeys.daily_campaign_report, journeys.campaign_abandonment_rate,
    journeys.journey_path_counts, journeys.drop_bounced_journeys, journeys.abandoned_products,
    customers.enrich_events, customers.cart_velocity, customers.ip_purchase_velocity, customers.past_behavior,
    customers.fraud_review_queue, stations.measure_groups, stations.distinct_active_alerts, landing.late_events,
    models.purchase_anomaly_model,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_pair_explosion(spark, sf, query):
    plan = _plan(query(spark, sf))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark, sf):
    plan = _plan(events.abandoned_checkouts(spark, sf))
    assert "ReadSchema: struct<value:string>" in plan or "struct<value:string>" in plan
    readings = _plan(stations.stale_stations(spark, sf))
    assert "struct<sensor:string,ts:timestamp>" in readings
    assert "PushedFilters: [IsNotNull(ts), LessThanOrEqual(ts," in readings


@pytest.fixture(scope="module")
def hot(spark):
    """Made-up events: user 1 holds a third of the rows, bursts included."""
    rnd = random.Random(7)
    t0 = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(3000):
        user = 1 if i % 3 == 0 else rnd.randint(2, 40)
        sec = rnd.randint(0, 5 * 86400) if i % 30 else 3600 * 5 + rnd.randint(0, 20)
        kind = rnd.choice(["checkout_start", "purchase", "add_to_cart"])
        rows.append((f"e{i:05d}", user, t0 + dt.timedelta(seconds=sec, microseconds=rnd.randint(0, 3) * 250000),
                     kind))
    return spark.createDataFrame(rows, "event_id string, user_id bigint, ts timestamp, event_type string")


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_neighbor_matches_plain_window(spark, hot):
    got = with_neighbor(hot, ["user_id"], ["ts", "event_id"], ["event_id"], direction="next", prefix="n_",
                        bucket_us=600_000_000)
    want = hot.withColumn("n_event_id", F.lead("event_id").over(
        Window.partitionBy("user_id").orderBy("ts", "event_id")))
    assert _rows(got, ["event_id", "n_event_id"]) == _rows(want, ["event_id", "n_event_id"])
    back = with_neighbor(hot, ["user_id"], ["ts", "event_id"], ["event_id"], direction="prev", prefix="p_",
                         bucket_us=600_000_000)
    plain = hot.withColumn("p_event_id", F.lag("event_id").over(
        Window.partitionBy("user_id").orderBy("ts", "event_id")))
    assert _rows(back, ["event_id", "p_event_id"]) == _rows(plain, ["event_id", "p_event_id"])


def test_next_within_matches_plain_window(spark, hot):
    within = 90_000_000
    got = with_next_within(hot, ["user_id"], ["ts", "event_id"], ["event_id"], within, bucket_us=100_000_000)
    nxt = F.lead(F.struct("event_id", "ts")).over(Window.partitionBy("user_id").orderBy("ts", "event_id"))
    want = hot.withColumn("_n", nxt).withColumn(
        "next_event_id", F.when(F.unix_micros("_n.ts") <= F.unix_micros("ts") + within, F.col("_n.event_id")))
    assert _rows(got, ["event_id", "next_event_id"]) == _rows(want, ["event_id", "next_event_id"])


def test_running_totals_match_plain_window(spark, hot):
    buy = F.col("event_type") == "purchase"
    got = with_running_totals(hot, ["user_id"], ["ts", "event_id"], sums={"n": buy.cast("long")},
                              maxes={"last": F.when(buy, F.col("ts"))}, bucket_us=600_000_000)
    w = Window.partitionBy("user_id").orderBy("ts", "event_id").rowsBetween(Window.unboundedPreceding, -1)
    want = hot.select("*", F.coalesce(F.sum(buy.cast("long")).over(w), F.lit(0)).alias("n"),
                      F.max(F.when(buy, F.col("ts"))).over(w).alias("last"))
    assert _rows(got, ["event_id", "n", "last"]) == _rows(want, ["event_id", "n", "last"])


@pytest.mark.parametrize("within", [0, 10_000_000, 86_400_000_000])
def test_trailing_count_matches_plain_window(spark, hot, within):
    got = with_trailing_count(hot, ["user_id"], within)
    w = Window.partitionBy("user_id").orderBy(F.unix_micros("ts")).rangeBetween(-within, 0)
    want = hot.withColumn("count", F.count(F.lit(1)).over(w))
    assert _rows(got, ["event_id", "count"]) == _rows(want, ["event_id", "count"])


def test_range_matches_match_plain_window(spark, hot):
    from eventflow.operators.sequence import with_range_matches
    before, after = 20_000_000, 45_000_000
    anchor, match = F.col("event_type") == "checkout_start", F.col("event_type") == "purchase"
    got = with_range_matches(hot, ["user_id"], anchor, match, before, after, carry=("event_id",),
                             bucket_us=50_000_000)
    frame = Window.partitionBy("user_id").orderBy(F.unix_micros("ts")).rangeBetween(-before, after)
    want = (hot.withColumn("_matched", F.collect_list(F.when(match, F.struct("event_id"))).over(frame))
            .filter(anchor))
    def norm(df):
        return sorted((r.event_id, tuple(sorted(m.event_id for m in r._matched))) for r in df.collect())
    assert norm(got) == norm(want)


@pytest.mark.parametrize("before, after", [(0, 86_400_000_000), (20_000_000, 45_000_000)])
def test_range_count_matches_plain_window(spark, hot, before, after):
    anchor, match = F.col("event_type") == "checkout_start", F.col("event_type") == "purchase"
    got = with_range_count(hot, ["user_id"], anchor, match, before, after)
    frame = Window.partitionBy("user_id").orderBy(F.unix_micros("ts")).rangeBetween(-before, after)
    want = hot.withColumn("count", F.sum(match.cast("long")).over(frame)).filter(anchor)
    assert _rows(got, ["event_id", "count"]) == _rows(want, ["event_id", "count"])


@pytest.mark.parametrize("query", [journeys.journey_path_counts, journeys.approx_daily_unique_users, journeys.campaign_abandonment_rate,
                                   customers.cart_velocity, customers.past_behavior], ids=lambda q: q.__name__)
def test_tables_that_grow_with_the_events_are_not_broadcast(spark, sf, query):
    """Estimates of such tables are far too low, so even a chosen broadcast could fill the driver."""
    result = query(spark, sf)
    result.collect()
    assert "BroadcastExchange" not in _plan(result)
