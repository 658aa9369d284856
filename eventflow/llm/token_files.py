"""Tokenised corpora as compact files.

A corpus folder holds ``code`` (the code length of every token id) and ``blocks``.
Each block is decoded on its own; it holds whole documents, their lengths, the coded
ids and bit offsets at which decoding can begin. Blocks lie in corpus order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.huffman import Code
from eventflow.llm.staging import staged
from eventflow.llm.tokenizer import worker_encoder

END_OF_DOCUMENT = 0
BLOCK_TOKENS = 1 << 18
LONGEST_CODE = 20
IDS_PER_COUNT = 1 << 20  # counted at once, over many documents
TEXTS_PER_CALL = 200  # bounds the pieces in memory at once
BLOCK_SCHEMA = ("part int, block int, first_token long, n_tokens long, doc_ids array<bigint>, lengths binary, "
                "checkpoints binary, data binary")


def tokenize(docs: DataFrame, tokenizer_path: str, order: str) -> DataFrame:
    """doc_id, position (the ``order`` column) and ids of each whole text, end id included.

    Ids are little-endian unsigned numbers of 2 bytes where the vocabulary fits, else 4.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition.value)
        end = END_OF_DOCUMENT.to_bytes(encoder.id_bytes, "little")
        for batch in (b.slice(at, TEXTS_PER_CALL) for b in batches for at in range(0, b.num_rows, TEXTS_PER_CALL)):
            ids = encoder.encode(batch.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([i + end for i in ids], pa.binary()),
                 pa.array([encoder.id_bytes] * len(ids), pa.int32())], names=["doc_id", "position", "ids", "id_bytes"])

    return docs.select(F.col("doc_id").cast("long"), F.col(order).cast("long").alias("position"),
                       F.coalesce("text", F.lit("")).alias("text")) \
        .mapInArrow(run, "doc_id long, position long, ids binary, id_bytes int")


def count_ids(tokens: DataFrame) -> DataFrame:
    """How often each id occurs in the corpus."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = np.frombuffer(b"".join(batch.column(0).to_pylist()), f"<u{batch.column(1)[0].as_py()}")
            for at in range(0, len(ids), IDS_PER_COUNT):
                found = np.bincount(ids[at:at + IDS_PER_COUNT])
                if len(found) > len(counts):
                    counts = np.pad(counts, (0, len(found) - len(counts)))
                counts[:len(found)] += found
        present = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(present), pa.array(counts[present])], names=["id", "n"])

    return tokens.select("ids", "id_bytes").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_corpus(docs: DataFrame, tokenizer_path: str, path: str, order: str = "doc_id",
                 block_tokens: int = BLOCK_TOKENS) -> None:
    """Tokenise documents once, build a code from the counts of all ids and write both tables.

    Documents are written in ascending order of the ``order`` column. A null text is
    written as an empty document, which holds only the end id. Documents without a
    place in that order come first.
    """
    spark = docs.sparkSession
    tokens = staged(tokenize(docs, tokenizer_path, order), "token-ids")
    counts = count_ids(tokens).collect()  # at most one row per id of the vocabulary
    code = Code.of_counts([c["id"] for c in counts], [c["n"] for c in counts], LONGEST_CODE)
    rows = list(zip(code.symbols.tolist(), code.lengths.tolist()))
    spark.createDataFrame(rows, "id long, length int").coalesce(1).write.parquet(f"{path}/code")
    shared = spark.sparkContext.broadcast(code)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, written = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int] = []
        parts: list[np.ndarray] = []
        waiting = 0

        def coded() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            data, checkpoints = shared.value.encode(ids)
            row = {"part": part, "block": block, "first_token": written, "n_tokens": len(ids),
                   "doc_ids": doc_ids,
                   "lengths": np.array([len(p) for p in parts], "<i8").tobytes(), "checkpoints": checkpoints, "data": data}
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 3]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], names=list(row))

        for batch in batches:
            for doc_id, ids, id_bytes in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                doc_ids.append(doc_id)
                parts.append(np.frombuffer(ids.as_buffer(), f"<u{id_bytes}"))
                waiting += len(parts[-1])
                if waiting >= block_tokens:
                    yield coded()
                    block, written, waiting = block + 1, written + waiting, 0
                    doc_ids, parts = [], []
        if parts:
            yield coded()

    (tokens.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id")
     .select("doc_id", "ids", "id_bytes").mapInArrow(run, BLOCK_SCHEMA).write.parquet(f"{path}/blocks"))


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (number of ids before the document) and ids (little-endian 32-bit) of a written corpus."""
    lengths = spark.read.parquet(f"{path}/code").collect()
    code = Code.of_lengths(np.array([r["id"] for r in lengths]), np.array([r["length"] for r in lengths]))
    shared = spark.sparkContext.broadcast(code)
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written part
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")) \
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = shared.value.decode(row["data"], row["checkpoints"], row["n_tokens"]).astype("<u4").tobytes()
                lengths = np.frombuffer(row["lengths"], "<i8")
                ends = np.cumsum(lengths)
                starts = (ends - lengths).tolist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(np.array(starts, "<i8") + row["start"]),
                     pa.array([ids[4 * a:4 * b] for a, b in zip(starts, ends.tolist())], pa.binary())],
                    names=["doc_id", "start", "ids"])

    return blocks.join(parts, "part") \
        .select("n_tokens", "doc_ids", "lengths", "checkpoints", "data", (F.col("first_token") + F.col("offset")).alias("start")) \
        .mapInArrow(run, "doc_id long, start long, ids binary")
