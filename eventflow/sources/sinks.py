"""Sinks: message destinations, file tables and upsert targets, for batch and streams.

A message destination holds ``(key, value)`` records per topic. With a Kafka
connector on the classpath it is a Kafka cluster (``kafka.bootstrap.servers``);
otherwise it is a folder with one Parquet sub-folder per topic, which keeps the
same message layout for tests and replays.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.session import new_work_dir

MESSAGE_SCHEMA = "key STRING, value STRING"
COMMIT_SCHEMA = "batch_id BIGINT, attempt STRING"


def apply_trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"}))


def topic_path(destination: str, topic: str) -> str:
    return f"{destination.rstrip('/')}/topic={topic}"


def write_messages(messages: DataFrame, destination: str, topic: str | None = None,
                   kafka_options: dict | None = None) -> None:
    """Append ``(key, value)`` messages to a topic, or route by a ``topic`` column when ``topic`` is None."""
    if kafka_options:
        writer = (messages.select("key", "value") if topic else messages).write.format("kafka").options(**kafka_options)
        if topic:
            writer = writer.option("topic", topic)
        writer.save()
        return
    if topic:
        messages.select("key", "value").write.mode("append").parquet(topic_path(destination, topic))
    else:
        messages.select("key", "value", "topic").write.mode("append").partitionBy("topic").parquet(destination)


def published(rows: DataFrame, messages: Callable[[DataFrame], DataFrame], topic: str | None,
              destination: str | None = None, kafka_options: dict | None = None) -> DataFrame:
    """Publish ``messages(rows)`` as :func:`write_messages` does, and return the rows.

    Rows are computed once: messages and caller read them from a fresh folder under the
    checkpoint root, which also stands in for the topics without a ``destination``.
    """
    spark, work = rows.sparkSession, new_work_dir(rows.sparkSession, "published")
    rows.write.parquet(f"{work}/rows")
    stored = spark.read.schema(rows.schema).parquet(f"{work}/rows")
    write_messages(messages(stored), destination or f"{work}/messages", topic, kafka_options)
    return stored


def read_messages(spark: SparkSession, destination: str, topic: str) -> DataFrame:
    """Messages of a topic in a folder destination (micro-batch outputs of a stream included)."""
    path = topic_path(destination, topic)
    df = spark.read.parquet(path)
    if "batch_id" in df.columns:
        df = read_batches(spark, path)
    return df.select(F.col("key").cast("string"), F.col("value").cast("string"))


def write_batch_output(rows: DataFrame, target: str, batch_id: int, partition_by=()) -> None:
    """Write one micro-batch's rows under ``batch_id=<n>/attempt=a<unique>``.

    A replayed batch writes a new attempt next to the old one instead of deleting
    anything. A record under ``_commits`` follows once all files are there, and
    :func:`read_batches` takes one recorded attempt per batch, so a crash or a replay
    neither duplicates nor loses rows.
    """
    target, attempt = target.rstrip("/"), f"a{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{target}/batch_id={batch_id}/attempt={attempt}")
    commit = rows.sparkSession.createDataFrame([(batch_id, attempt)], COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("append").parquet(f"{target}/_commits")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All micro-batch outputs under ``path``, one committed attempt per batch."""
    df = spark.read.parquet(path)
    commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{path.rstrip('/')}/_commits")
    chosen = commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return df.join(chosen, ["batch_id", "attempt"], "left_semi").drop("attempt")


def start_append(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                 partition_by=(), fmt: str = "parquet", name: str | None = None) -> StreamingQuery:
    """Append a stream to a file table; the checkpoint makes restarts exactly-once."""
    writer = (stream.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return apply_trigger(writer, trigger).start()


def start_messages(stream: DataFrame, destination: str, topic: str | None, checkpoint: str,
                   trigger: dict | None = None, kafka_options: dict | None = None) -> StreamingQuery:
    """Publish a stream of ``(key, value)`` messages to a topic, or by a ``topic`` column when ``topic`` is None."""
    messages = stream.select("key", "value") if topic else stream.select("key", "value", "topic")
    if kafka_options:
        writer = messages.writeStream.format("kafka").options(**kafka_options).option("checkpointLocation", checkpoint)
        return apply_trigger(writer.option("topic", topic) if topic else writer, trigger).start()
    if topic:
        return start_append(messages, topic_path(destination, topic), checkpoint, trigger)
    return start_append(messages, destination, checkpoint, trigger, partition_by=("topic",))


def start_upserts(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write the rows each micro-batch updated (update mode) as ``batch_id=<n>`` outputs.

    A batch replayed after a failure adds an identical attempt, so a restart
    neither duplicates nor loses updates; :func:`read_upserts` folds the batches
    into the current table.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_output(batch, path, batch_id)

    writer = (stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    return apply_trigger(writer, trigger).start()


def read_upserts(spark: SparkSession, path: str, keys) -> DataFrame:
    """The current table behind :func:`start_upserts`: each key's row from its latest batch."""
    updates = read_batches(spark, path)
    cols = [c for c in updates.columns if c != "batch_id"]
    latest = F.max_by(F.struct(*[F.col(c) for c in cols if c not in keys]), F.col("batch_id"))
    return updates.groupBy(*keys).agg(latest.alias("r")).select(*keys, *[f"r.{c}" for c in cols if c not in keys])


def start_fan_out(stream: DataFrame, outputs: dict, checkpoint: str, trigger: dict | None = None,
                  kafka_options: dict | None = None, partition_by: dict | None = None) -> StreamingQuery:
    """One streaming query writing each micro-batch to several destinations.

    ``outputs`` maps a file path (or, with ``kafka_options``, a ``kafka:<topic>``
    name) to a function turning the batch into that output's rows; ``partition_by``
    maps file paths to partition columns. The stateful
    part of the stream runs once; each output of batch ``n`` is written under
    ``batch_id=n`` by :func:`write_batch_output`, so a restart neither duplicates
    nor loses rows (Kafka outputs are at-least-once).
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if batch_id and batch.isEmpty():
                return  # the first batch leaves a table even without rows
            for target, shape in outputs.items():
                rows = shape(batch)
                if target.startswith("kafka:"):
                    rows.select("key", "value").write.format("kafka").options(**(kafka_options or {})) \
                        .option("topic", target[len("kafka:"):]).save()
                else:
                    write_batch_output(rows, target, batch_id, (partition_by or {}).get(target, ()))
        finally:
            batch.unpersist()

    writer = (stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    return apply_trigger(writer, trigger).start()
