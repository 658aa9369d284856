"""Intermediate results in the shared checkpoint folder, and numbering of large groups."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.session import ensure_checkpoint_dir, new_work_dir

ROWS_PER_PART = 20_000
HOT_SHARE = 1000


def staged(rows: DataFrame, name: str, **options) -> DataFrame:
    """Write rows as Parquet, with the writer's ``options``, to a fresh shared folder and read them back.

    Later passes read the files, so a lost executor costs no recomputation.
    """
    path = new_work_dir(rows.sparkSession, name)
    rows.write.mode("overwrite").options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Reliable checkpoint of a narrow table that several later steps read."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def constant_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table of constants, e.g. ``schema`` "name:string,n:int"."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def keep_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs``, all columns as they are, whose doc_id is among ``ids``.

    A null doc_id is an id like any other: documents without one stay if one of them is kept.
    """
    return docs.join(ids.select(F.col("doc_id").alias("_kept_id")), F.col("doc_id").eqNullSafe(F.col("_kept_id")), "left_semi")


def join_counted(rows: DataFrame, counted: DataFrame, keys: list[str], count: str, total: int) -> DataFrame:
    """Inner join with a table that has one row for each key and ``count``, the number of ``rows`` with it.

    ``total`` is the number of rows. Fewer than HOT_SHARE keys can hold more than one
    in HOT_SHARE rows; these few are broadcast, and no other key is large. Both tables
    are read twice, so they should be staged.
    """
    hot = F.col(count) * HOT_SHARE > total
    frequent = F.broadcast(counted.filter(hot))
    others = rows.join(F.broadcast(counted.filter(hot).select(*keys)), keys, "left_anti").join(counted.filter(~hot), keys)
    return rows.join(frequent, keys).unionByName(others)


def with_running_total(rows: DataFrame, group: str, order: str, value: Column, name: str,
                       rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Add the sum of ``value`` over the rows before each one in its group.

    The order within a group is a fixed shuffle by ``order``. Groups of any size are
    dealt over parts of about ``rows_per_part`` rows; only one sum per group and part
    is ordered as a whole. ``rows`` are read twice, so they should be staged.
    """
    parts = rows.count() // rows_per_part + 1
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(order), F.lit(parts))).withColumn("_value", value)
    earlier_parts = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy(group, "_part").agg(F.sum("_value").alias("_total"))
               .select(F.col(group).alias("_group"), F.col("_part").alias("_in_part"),
                       F.coalesce(F.sum("_total").over(earlier_parts), F.lit(0)).alias("_offset")))
    earlier_rows = (Window.partitionBy(group, "_part").orderBy(order)
                    .rowsBetween(Window.unboundedPreceding, -1))
    within = F.coalesce(F.sum("_value").over(earlier_rows), F.lit(0))
    return (dealt.withColumn("_within", within)
            .join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_in_part")))
            .withColumn(name, F.col("_offset") + F.col("_within"))
            .drop("_part", "_value", "_within", "_group", "_in_part", "_offset"))
