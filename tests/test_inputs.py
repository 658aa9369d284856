"""Inputs as they are stored at scale or left by a crash: many files, text after JSON, half-written batches."""

import json

import pytest
from pyspark.sql import functions as F

from eventflow.operators.envelope import ad_clicks, flatten_events, read_flattened
from eventflow.operators.validate import valid_events, validate_events
from eventflow.operators.weather import alert_features, forecast_periods
from eventflow.sources import sinks
from eventflow.sources.tables import read_raw_events, read_table_stream

EVENT = {"event_id": "a", "timestamp": "2025-03-03T10:00:00Z", "user_id": 1, "event_type": "purchase", "order_id": "o"}
BAD_ENDS = [" trailing", "{}", "}", ",1", ',"end-of-text"', "]"]


@pytest.mark.parametrize("files", [1, 3])
def test_stream_reads_tables_of_any_number_of_files(spark, sf, tmp_path, files):
    raw = read_raw_events(spark, sf)
    target = f"{tmp_path}/raw_events.parquet"
    raw.repartition(files).write.parquet(target if files > 1 else f"{tmp_path}/one")
    if files == 1:
        next((tmp_path / "one").glob("part-*.parquet")).rename(target)
    query = (read_table_stream(spark, str(tmp_path), "raw_events").writeStream.format("parquet")
             .option("path", f"{tmp_path}/out").option("checkpointLocation", f"{tmp_path}/state")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/out").count() == raw.count()


def test_text_after_json_is_rejected(spark):
    good = json.dumps(EVENT)
    late = json.dumps(EVENT | {"timestamp": EVENT["timestamp"] + "\n"})
    values = [good, f" {good}\n", late, *(good + end for end in BAD_ENDS)]
    raw = spark.createDataFrame([("t", 0, i, None, None, v) for i, v in enumerate(values)],
                                "topic string, partition int, offset long, kafka_ts timestamp, key string, value string")
    errors = {r.offset: r.error for r in validate_events(raw).collect()}
    assert errors == {0: None, 1: None, 2: "invalid_timestamp"} | {i: "malformed_json" for i in range(3, len(values))}
    assert flatten_events(raw).count() == 3
    assert read_flattened(raw.unionByName(raw.limit(1).withColumn("value", F.lit("[1]")))).count() == 3

    data = '{"campaign_id": "c"}'
    clicks = spark.createDataFrame([("e", "t", "x", "ad_click", data + end) for end in ["", *BAD_ENDS]],
                                   "event_id string, tracking_id string, timestamp string, event_type string, event_data string")
    assert sorted(str(r.campaign_id) for r in ad_clicks(clicks).collect()) == ["None"] * len(BAD_ENDS) + ["c"]


def test_weather_replies_with_text_after_json_give_no_rows(spark):
    body = '{"features": [{"properties": {"id": "1"}}], "properties": {"periods": [{"name": "Tonight"}]}}'
    replies = spark.createDataFrame([(i, None, "o", 1, 2, body + end) for i, end in enumerate(["", *BAD_ENDS])],
                                    "response_id long, fetched_at timestamp, office string, grid_x int, grid_y int, body string")
    assert [r.response_id for r in alert_features(replies).collect()] == [0]
    assert [r.response_id for r in forecast_periods(replies).collect()] == [0]


def test_unfinished_attempts_are_not_read(spark, tmp_path):
    path = str(tmp_path / "out")
    sinks.write_batch_output(spark.range(2), path, 0)
    sinks.write_batch_output(spark.range(2), path, 0)  # a replay
    spark.range(1).write.parquet(f"{path}/batch_id=0/attempt=a0")  # left by a crash before its commit record
    assert sinks.read_batches(spark, path).count() == 2


def test_types_are_chosen_before_deduplication(spark, sf):
    plan = valid_events(read_raw_events(spark, sf), types=("purchase",))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("IN (purchase)") if "IN (purchase)" in plan else \
        plan.index("Aggregate") < plan.index("= purchase")
