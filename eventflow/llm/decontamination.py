"""Find passages of benchmark items in documents with an Aho-Corasick automaton.

Items and documents are normalised to words. The automaton holds every window of
consecutive item words and reads a document once, word by word.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.staging import staged

# Digits, ASCII letters and everything beyond ASCII, after lower-casing A-Z.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
BLOCK_BYTES = 8_000_000
SCAN_SCHEMA = ("doc_id long, row long, n_words long, items array<string>, "
               "spans array<struct<`start`:int,`end`:int>>")
_built: dict[str, WindowMatcher] = {}


class WindowMatcher:
    """All windows of ``window`` consecutive words of the items; a shorter item is one window."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in WORD.findall(text.encode().lower())]
            for at in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[at:at + window]), set()).add(item)
        for key, found in owners.items():
            self.automaton.add_word(key, (len(key), found))
        if owners:
            self.automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[str], list[dict[str, int]]]:
        """Number of words, items found, and the code point span of every word inside a match."""
        words = WORD.findall(text.lower())
        get = self.numbers.get
        numbers = tuple([get(w, 0) for w in words])
        items: set[str] = set()
        hit: set[int] = set()
        if any(numbers):
            for last, (length, found) in self.automaton.iter(numbers):
                items |= found
                hit.update(range(last - length + 1, last + 1))
        return len(words), sorted(items), _spans(text, hit) if hit else []


def _spans(text: bytes, hit: set[int]) -> list[dict[str, int]]:
    """Map word numbers to code point offsets in the original text."""
    spans, at, code_points = [], 0, 0
    for i, match in enumerate(WORD.finditer(text.lower())):
        if i in hit:
            code_points += len(text[at:match.start()].decode(errors="replace"))
            length = len(match[0].decode(errors="replace"))
            spans.append({"start": code_points, "end": code_points + length})
            code_points, at = code_points + length, match.end()
    return spans


def _scan_block(docs: DataFrame, items: list[tuple[str, str]], window: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)
    name = uuid.uuid4().hex  # a worker builds the automaton once and keeps it between tasks

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _built:
            _built.clear()
            _built[name] = WindowMatcher(shared.value, window)
        matcher = _built[name]
        for batch in batches:
            found = [matcher.scan(text.as_py()) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([f[0] for f in found], pa.int64()),
                 pa.array([f[1] for f in found], pa.list_(pa.string())),
                 pa.array([f[2] for f in found], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                names=["doc_id", "row", "n_words", "items", "spans"])

    texts = docs.select(F.col("doc_id").cast("long"), "row", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    return texts.mapInArrow(run, SCAN_SCHEMA)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                            block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where documents repeat ``window`` consecutive words of a benchmark item.

    Returns doc_id, n_words, items (sorted ids of the items found) and spans (code
    point offsets in the original text of every word inside a match). Null texts and
    items have no words and match nothing; an item with a null id matches under the
    empty id.

    Every document row gives one row, also where rows share a doc_id or have none.

    The items are read in blocks of about ``block_bytes`` of text, one automaton each and
    one at a time, so memory stays bounded for a benchmark of any size. Benchmarks up to
    that size take a single pass over the documents.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text") \
        .filter("text IS NOT NULL")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    if blocks == 1:
        return _scan_block(texts, [tuple(r) for r in items.collect()], window).drop("row")
    texts = staged(texts, "numbered-documents")
    block_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    scans = (staged(_scan_block(texts, [tuple(r) for r in items.filter(block_of == b).collect()], window), "benchmark-scan")
             for b in range(blocks))
    return reduce(DataFrame.unionByName, scans).groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans")).drop("row")


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: n_words, n_hit, n_items, items_sha256 and contaminated."""
    return find_benchmark_passages(docs, benchmark, window).select(
        "doc_id", "n_words", F.size("spans").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
