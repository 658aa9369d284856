"""Balanced shards by longest-processing-time scheduling.

Rows of one group stay together. Groups are placed from largest to smallest, each in
the shard with the fewest bytes so far, which a heap finds.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.staging import checkpointed, with_running_total

RESOLUTION = 1024


def place_largest_first(sizes: list[tuple[int, object]], shards: int) -> dict[object, int]:
    """Shard of each (size, key), always the least loaded one, lowest number on ties."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for size, key in sorted(sizes, key=lambda item: (-item[0], item[1])):
        load, shard = heap[0]
        placed[key] = shard
        heapq.heapreplace(heap, (load + size, shard))
    return placed


def shard_groups(rows: DataFrame, shards: int, resolution: int = RESOLUTION) -> DataFrame:
    """Add ``shard`` to rows with a ``group_key`` (long) and a ``size`` (long, at least 1).

    A group above 1/(shards * resolution) of all bytes is placed by itself. Smaller
    groups are placed in bundles by key, so the driver holds at most about
    3 * shards * resolution sizes however many groups there are, and the shards
    differ by about one bundle. A group larger than a fair share stays whole and
    has a shard to itself. An empty table gives an empty result.
    """
    spark = rows.sparkSession
    bundles = shards * resolution
    total = rows.agg(F.sum("size")).first()[0] or 0
    alone = F.col("bytes") > total / bundles
    units = (rows.groupBy("group_key").agg(F.sum("size").alias("bytes"))
             .groupBy(alone.alias("alone"),
                      F.when(alone, F.col("group_key")).otherwise(F.pmod("group_key", F.lit(bundles))).alias("unit"))
             .agg(F.sum("bytes").alias("bytes")).collect())
    placed = place_largest_first([(u["bytes"], (u["alone"], u["unit"])) for u in units], shards)

    def shards_of(alone: bool, key: str, shard: str) -> DataFrame:
        pairs = [(unit, to) for (single, unit), to in placed.items() if single == alone]
        return F.broadcast(spark.createDataFrame(pairs, f"{key} long, {shard} int"))

    return (rows.withColumn("_bundle", F.pmod("group_key", F.lit(bundles)))
            .join(shards_of(True, "group_key", "_own"), "group_key", "left")
            .join(shards_of(False, "_bundle", "_shared"), "_bundle", "left")
            .withColumn("shard", F.coalesce("_own", "_shared"))
            .drop("_bundle", "_own", "_shared"))


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Place documents in shards of nearly equal bytes; equal texts share a shard.

    Returns doc_id, size (UTF-8 bytes plus one), text_crc32, shard and slot, which
    counts the shard's documents from 0 without gaps. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    sized = checkpointed(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group_key")))
    placed = checkpointed(shard_groups(sized, shards).drop("group_key"))
    return with_running_total(placed, "shard", "doc_id", F.lit(1), "slot") \
        .select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))
