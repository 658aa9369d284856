"""Model queries: held-out quality of the propensity model and an exact check of the
anomaly scores against a direct computation. Records in the second test are made up."""

import datetime as dt
import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from fixtures import event, iso, raw_frame
from eventflow.operators.models import JOURNEY_COLUMNS, conversion_propensity, journey_features, purchase_anomalies
from eventflow.operators.validate import valid_events
from eventflow.plans import models
from eventflow.schemas import TABLE_SCHEMAS
from eventflow.sources.tables import read_raw_events, read_table


def _profiles(spark, *users):
    """Profiles of users who share one address."""
    now = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(u, "a@x", "DE", "Bonn", "10.0.0.1", now, now) for u in users],
                                 TABLE_SCHEMAS["user_profiles"])


def test_propensity_beats_chance_on_held_out_journeys(spark, sf):
    scored = models.conversion_propensity_model(spark, sf)
    splits = {r.split: r["count"] for r in scored.groupBy("split").count().collect()}
    assert splits.get("train", 0) > 0 and splits.get("test", 0) > 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(
        scored.filter("split = 'test'"))
    assert auc > 0.65
    assert scored.filter("probability < 0 OR probability > 1").count() == 0


def test_anomaly_scores_match_direct_computation(spark):
    gaps = [600, 650, 620, 610, 5, 640]
    times, t = [], 0.0
    for g in [0] + gaps:
        t += g
        times.append(t)
    values = [event(f"p{i}", "purchase", s, user_id=9) for i, s in enumerate(times)]
    values += [event("q0", "purchase", 0, user_id=8), event("q1", "purchase", 1, user_id=8)]
    rows = {r.event_id: r for r in purchase_anomalies(valid_events(raw_frame(spark, values)), _profiles(spark)).collect()}
    xs = [math.log1p(g) for g in gaps]
    for i in range(len(times)):
        r = rows[f"p{i}"]
        if i == 0:
            assert r.gap_seconds is None and r.score is None
            continue
        assert r.gap_seconds == pytest.approx(gaps[i - 1])
        history = xs[:i - 1]
        if len(history) < 3:
            assert r.score is None
            continue
        mean = sum(history) / len(history)
        std = math.sqrt(max(sum(x * x for x in history) / len(history) - mean * mean, 0.0))
        assert r.score == pytest.approx((mean - xs[i - 1]) / max(std, 0.1))
    assert rows["p5"].anomalous and not rows["p4"].anomalous
    assert rows["q1"].score is None and not rows["q1"].anomalous


def test_many_purchases_from_one_address_are_anomalous(spark):
    values = [event(f"p{i}", "purchase", i, user_id=i) for i in range(4)]
    rows = purchase_anomalies(valid_events(raw_frame(spark, values)), _profiles(spark, 0, 1, 2), address_limit=3).collect()
    assert {r.event_id: (r.address_purchases, r.anomalous) for r in rows} == {
        "p0": (1, False), "p1": (2, False), "p2": (3, True), "p3": (0, False)}


def test_later_events_change_no_feature_and_open_journeys_have_no_label(spark):
    early = [event("i", "ad_impression", 0, user_id=1), event("v", "landing_page_view", 30, user_id=1)]
    later = [event("k", "ad_click", 400, user_id=1), event("b", "purchase", 500, user_id=1)]

    def features(values, as_of):
        row = journey_features(valid_events(raw_frame(spark, values)), _profiles(spark, 1), as_of=as_of).first().asDict()
        return row.pop("label"), row.pop("open"), row

    label, is_open, before = features(early, iso(60))
    assert label is None and is_open
    assert features(early + later, iso(60)) == (None, True, before)
    assert features(early + later, iso(900)) == (1.0, False, before)
    assert features(early, iso(90_000)) == (0.0, False, before)


def test_conversion_model_reads_the_events_once(spark, sf):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    events = valid_events(read_raw_events(spark, sf)).select("event_id", *JOURNEY_COLUMNS)
    conversion_propensity(events.mapInPandas(counted, events.schema), read_table(spark, sf, "user_profiles")).collect()
    assert read.value == events.count()
