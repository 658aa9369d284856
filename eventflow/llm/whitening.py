"""Whitening of embeddings: directions of largest variance, scaled to variance one.

Equal vectors are grouped first. Each distinct vector enters the covariance once, with
the number of its copies as weight, and is whitened once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.staging import join_counted, staged

KEY = ["_hash", "_hash2"]  # 128 bits together
LONGEST_LONG = float(1 << 63)


def whole_numbers(vector: Column, scale: int = 1024, offset: int = 100_000) -> Column:
    """Entries as whole steps of 1 / ``scale``, above zero for entries of common size."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + offset)


def usable_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is filled, with finite entries and the most frequent length (of equals, the longest)."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    filled = rows.filter(F.col(vector).isNotNull() & (F.size(vector) > 0)).filter(finite)
    lengths = filled.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return filled.filter(F.size(vector) == (lengths["length"] if lengths else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def scatter(vectors: DataFrame, vector: str, weight: str, n: int, sums: list) -> np.ndarray:
    """Weighted sum of (v - mean)(v - mean)^T over all rows, with mean = ``sums`` / ``n``.

    Every task multiplies its centred vectors; Spark adds up the matrices row by row.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(sums), len(sums)))
        for batch in batches:
            if batch.num_rows:
                centred = (n * _matrix(batch.column(0)) - np.array(sums)) / n
                total += centred.T @ (centred * batch.column(1).to_numpy()[:, None])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], names=["row", "sums"])

    parts = vectors.select(vector, weight).mapInArrow(run, "row int, sums array<double>")
    rows = parts.groupBy("row").agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")).orderBy("row").collect()
    return np.array([r["sums"] for r in rows])


def whiten(rows: DataFrame, vector: str, components: int = 8, count_copies: bool = True) -> DataFrame:
    """Project ``vector`` (whole numbers, all of one length) on the directions of largest variance.

    With ``count_copies`` every row counts in sums and covariance, otherwise every
    distinct vector counts once. Returns all columns of ``rows`` but the vector, and for
    each component from 1 up to ``components``: n (vectors that count), deviation (exact
    sum of (n * x - sum)^2 over dimensions, null beyond 64 bits), whitened, explained (the
    component's share of the variance) and identity_error (largest entry by which the
    covariance of the whitened vectors differs from the identity). Directions without
    variance are left out, so equal vectors give no rows, as does an empty table.
    """
    spark = rows.sparkSession
    keyed = staged(rows.withColumn(KEY[0], F.xxhash64(vector)).withColumn(KEY[1], F.xxhash64(F.lit(1), vector)), "vectors")
    distinct = staged(keyed.groupBy(*KEY, vector).agg(F.count("*").alias("_copies"))
                      .withColumn("_weight", F.col("_copies") if count_copies else F.lit(1).cast("long")), "distinct-vectors")
    first = distinct.select(F.size(vector).alias("length")).first()
    length = first["length"] if first else 0
    n, n_rows, *sums = distinct.agg(F.sum("_weight"), F.sum("_copies"),
                                    *(F.sum(F.col(vector)[i] * F.col("_weight")) for i in range(length))).first()
    values, vectors = np.linalg.eigh(scatter(distinct, vector, "_weight", n, sums) / n) if length else (np.zeros(0), np.zeros((0, 0)))
    varied = np.flatnonzero(values > length * np.finfo(float).eps * max(values, default=0))[::-1][:components]
    explained = (values[varied] / values.sum()).tolist() if len(varied) else []
    directions = spark.sparkContext.broadcast(vectors[:, varied] / np.sqrt(values[varied]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            apart = n * _matrix(batch.column(4)) - np.array(sums)
            exact = np.square(apart).sum(axis=1)  # right below 64 bits, whatever overflows on the way
            too_long = np.square(apart.astype(float)).sum(axis=1) >= LONGEST_LONG
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(exact, mask=too_long), pa.array(list(apart / n @ directions.value))],
                names=[*KEY, "_copies", "_weight", "deviation", "_whitened"])

    whitened = staged(distinct.select(*KEY, "_copies", "_weight", vector).mapInArrow(
        run, "_hash long, _hash2 long, _copies long, _weight long, deviation long, _whitened array<double>"), "whitened-vectors")
    error = 0.0
    if len(varied):
        means = [F.sum(F.col("_whitened")[i] * F.col("_weight")) for i in range(len(varied))]
        error = float(np.abs(scatter(whitened, "_whitened", "_weight", n, list(whitened.agg(*means).first())) / n
                             - np.eye(len(varied))).max())
    shares = F.lit(explained) if explained else F.array().cast("array<double>")
    return (join_counted(keyed.drop(vector), whitened.drop("_weight"), KEY, "_copies", n_rows or 0)
            .withColumn("_explained", shares)
            .select(*(c for c in rows.columns if c != vector), "deviation", F.posexplode(F.arrays_zip("_whitened", "_explained")).alias("_at", "_value"))
            .select(*(c for c in rows.columns if c != vector), (F.col("_at") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                    "deviation", F.col("_value._whitened").alias("whitened"), F.col("_value._explained").alias("explained"),
                    F.lit(error).alias("identity_error")))
