"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two fingerprints at most 2h bits apart have a common neighbour at most h bits from
each. Every distinct fingerprint therefore emits all its variants within h bits, and
fingerprints that meet at a variant are linked.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.arrow import map_texts
from eventflow.llm.staging import checkpointed, keep_documents
from eventflow.operators.components import components

BYTE_LANES = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half the hashes.

    Bits are counted in the eight byte lanes of a word, 255 hashes at a time.
    """
    if not len(hashes):
        return 0
    runs = np.arange(0, len(hashes), 255)
    counts = np.zeros((8, 8), dtype=np.int64)
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & BYTE_LANES, runs)
        counts[:, shift] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    bits = counts.reshape(64) * 2 > len(hashes)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the text's word shingles, repeats included; 0 without words."""
    words = text.lower().split()  # on bytes, both treat ASCII only
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype=np.uint64)
    return majority_bits(hashes)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and the fingerprint of its text, as a signed long. A null text has no words."""

    def signed(text: bytes) -> tuple[int]:
        value = fingerprint(text, shingle_words)
        return (value - (1 << 64) if value >> 63 else value,)

    return map_texts(docs, "text", ["doc_id"], signed, "fp long")


def ball(radius: int) -> list[int]:
    """Signed 64-bit masks with at most ``radius`` bits set."""
    masks = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def similar_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` at most ``max_bits`` apart.

    ``max_bits`` is even. Fingerprints at one variant are all within ``max_bits`` of
    each other, and there are at most as many as variants, so linking each to the
    smallest keeps every group connected without listing all pairs.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: half of it is the radius of the variants")
    variants = distinct.select("fp", F.explode(F.lit(ball(max_bits // 2)).cast("array<bigint>")).alias("mask")) \
        .select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("variant"))
    return (variants.withColumn("first", F.min("fp").over(Window.partitionBy("variant")))
            .filter("fp != first").select(F.col("first").alias("a"), F.col("fp").alias("b")).distinct()
            .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` differing bits.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id
    reachable over links. Documents without words share fingerprint zero, which is
    linked like any other, and so are documents without an id; a group of only these has
    no component_id. An empty table gives an empty result.
    """
    printed = checkpointed(fingerprints(docs, shingle_words))
    distinct = checkpointed(printed.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    linked = components(similar_fingerprints(distinct, max_bits))
    member = distinct.join(linked, F.col("fp") == F.col("node"), "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = member.join(smallest, "component").select("fp", "component_id")
    return (printed.join(groups, "fp")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))


def one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep the document with the smallest doc_id of every near-duplicate group.

    All columns stay as they are. Of rows that repeat a document's id and text one
    stays. Other texts under the same id, or without an id, are kept or dropped together.
    """
    groups = checkpointed(near_duplicates(docs, shingle_words, max_bits).select("doc_id", "component_id"))
    kept = keep_documents(docs, groups.filter("doc_id <=> component_id"))
    repeated = groups.groupBy("doc_id").count().filter("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])
