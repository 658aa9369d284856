"""Interleaving of sources at target weights by proportionate-fair (Pfair) scheduling.

Every source is cut into blocks of equal bytes. In an ideal mix all sources flow at
once, at their exact weights, and when one runs out the others share its part. A block
may start at the slot in which the ideal mix begins it and must be placed by the slot
in which the ideal mix ends it. The earliest deadline among the released blocks goes
next, so at any point every source is less than one block away from its share.
"""

from __future__ import annotations

import heapq
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.staging import checkpointed, constant_table, with_running_total

# Releases and deadlines this close to a whole slot are whole: the rest is rounding of floating-point numbers.
ROUNDING = 1e-6


def pfair_slots(blocks: dict[int, int], weights: dict[int, float] | None = None) -> dict[tuple[int, int], int]:
    """Slot of each (lane, block), for ``blocks[lane]`` blocks at ``weights[lane]``.

    Without weights, lanes are weighted by their blocks, so all end together.
    """
    weights = weights or blocks
    # Ideal time runs until a lane is empty; between two such ends, slots pass at the weight of the lanes left.
    ends = sorted((n / weights[lane], weights[lane]) for lane, n in blocks.items())
    times = [0.0, *(time for time, _ in ends)]
    rates = [*accumulate((w for _, w in reversed(ends)))][::-1]
    begins = [0.0, *accumulate((b - a) * rate for a, b, rate in zip(times, times[1:], rates))]
    starts: list[tuple[int, int, int, int]] = []
    for lane, n in blocks.items():
        phase, edge = 0, 0.0
        for j in range(n):
            released = edge
            time = (j + 1) / weights[lane]
            while phase < len(ends) - 1 and times[phase + 1] < time:
                phase += 1
            edge = begins[phase] + (time - times[phase]) * rates[phase]
            starts.append((int(released + ROUNDING), -int(-(edge - ROUNDING) // 1), lane, j))
    starts.sort()
    ready: list[tuple[int, int, int]] = []
    placed, at = {}, 0
    for slot in range(len(starts)):
        while at < len(starts) and (starts[at][0] <= slot or not ready):
            heapq.heappush(ready, starts[at][1:])
            at += 1
        _, lane, j = heapq.heappop(ready)
        placed[lane, j] = slot
    return placed


def whole_parts(weights: dict[int, float], slots: int) -> dict[int, int]:
    """Weights as whole parts of a round, by largest remainder, at least one each."""
    total = sum(weights.values())
    exact = {lane: w / total * slots for lane, w in weights.items()}
    parts = {lane: max(1, int(x)) for lane, x in exact.items()}
    by_remainder = sorted(exact, key=lambda lane: (parts[lane] - exact[lane], lane))
    for lane in by_remainder[:max(0, slots - sum(parts.values()))]:
        parts[lane] += 1
    return parts


def mix_sources(docs: DataFrame, exponent: float = 0.5, block_bytes: int = 65_536, slots: int = 256) -> DataFrame:
    """Order all documents so that every stretch of the corpus holds the target mix.

    The target weight of a source is proportional to its bytes to the power
    ``exponent``: 1 keeps natural shares, 0 makes them equal. Every source has a lane
    of its own. Nothing is dropped or repeated: when a source runs out, the others go
    on at their weights among themselves. The plan holds one number for each block,
    in rows of up to ``slots``.

    Returns doc_id, source, lane, block (the document's block in its lane), slot (the
    place of that block in the mix) and mix_position, whose ascending order is the
    mixed corpus. A document belongs to the block in which its first byte lies. A
    null source is a source of its own; a null text counts as empty.
    """
    spark = docs.sparkSession
    sized = checkpointed(docs.select("doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
                                     .alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("bytes")) \
        .withColumn("weight", F.pow("bytes", F.lit(exponent))).orderBy("source").collect()
    blocks = {lane: -(-s["bytes"] // block_bytes) for lane, s in enumerate(sources)}
    placed = pfair_slots(blocks, {lane: s["weight"] for lane, s in enumerate(sources)})
    plan = constant_table(spark, [{"l": lane, "r": first // slots, "s": [placed[lane, j] for j in range(first, min(first + slots, n))]}
                                  for lane, n in blocks.items() for first in range(0, n, slots)],
                          "l:int,r:long,s:array<bigint>")
    lanes = constant_table(spark, [{"_source": s["source"], "lane": lane} for lane, s in enumerate(sources)],
                           "_source:string,lane:int")
    laned = checkpointed(sized.join(F.broadcast(lanes), F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))
    return (with_running_total(laned, "lane", "doc_id", F.col("size"), "start")
            .withColumn("block", F.floor(F.col("start") / block_bytes))
            .join(F.broadcast(plan), (F.col("lane") == F.col("l")) & (F.floor(F.col("block") / slots) == F.col("r")))
            .withColumn("slot", F.element_at("s", (F.col("block") % slots + 1).cast("int")))
            .select("doc_id", "source", "lane", "block", "slot",
                    (F.col("slot") * block_bytes + F.col("start") % block_bytes).alias("mix_position")))
