"""Readers for the project's Parquet tables, always with a declared schema.

A table ``name`` lives at ``<folder>/<name>.parquet``. Declaring the schema keeps
scans from inferring types, lets Catalyst prune columns and push filters into the
Parquet reader, and gives streaming readers the fixed schema they require.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table, which may be a single file or a folder of files.

    The file source accepts a single file only as a pattern, so the last letter of
    the path is written as one.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(folder, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def read_topic(spark: SparkSession, topic: str, kafka_options: dict, stream: bool = True) -> DataFrame:
    """A Kafka topic in the columns of the raw_events table, as a stream or as it is now."""
    reader = spark.readStream if stream else spark.read
    return as_raw_events(reader.format("kafka").options(**kafka_options).option("subscribe", topic).load())


def as_raw_events(records: DataFrame) -> DataFrame:
    """Kafka records (binary key and value, timestamp) as raw_events rows."""
    return records.select("topic", "partition", "offset", F.col("timestamp").alias("kafka_ts"),
                          F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def read_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_events")
