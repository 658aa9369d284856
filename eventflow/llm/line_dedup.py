"""Remove lines that many documents repeat, keeping each in the newest document only.

Lines are known by their hashes. Those already met lie in sorted runs on levels: a batch
of documents is merged against the runs, and what it alone holds becomes a new run. Once
a level has several runs, they are compacted into one of the next level, so a batch meets
few runs however many came before. Only DataFrame functions are used.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.staging import join_counted, staged
from eventflow.session import new_work_dir

HASH = ["hash", "hash2"]  # 128 bits together
WHITE_SPACE = " \t\n\x0b\f\r"
NO_ID = -(1 << 63)


class LineRuns:
    """Levelled runs of line hashes, each sorted within buckets so that merging needs no shuffle of the runs."""

    def __init__(self, spark: SparkSession, runs_per_level: int = 4):
        self.spark, self.runs_per_level = spark, runs_per_level
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.path = new_work_dir(spark, "line-runs")
        self.levels: list[list[str]] = []

    def add(self, batch: DataFrame) -> None:
        """Add the rows of ``batch``, one for each hash, whose hash is in no run yet."""
        fresh = reduce(lambda rows, run: rows.join(self.spark.table(run), HASH, "left_anti"),
                       (run for level in reversed(self.levels) for run in level), batch)
        self._store(fresh, 0)

    def _store(self, rows: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        (rows.repartition(self.buckets, *HASH).write.bucketBy(self.buckets, *HASH).sortBy(*HASH)
         .option("path", f"{self.path}/{name}").saveAsTable(name))
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) == self.runs_per_level:
            full, self.levels[level] = self.levels[level], []
            self._store(self._union(full), level + 1)
            self._forget(full)

    def _union(self, runs: list[str]) -> DataFrame:
        return reduce(DataFrame.unionByName, map(self.spark.table, runs))

    def _forget(self, runs: list[str]) -> None:
        for run in runs:
            self.spark.sql(f"DROP TABLE {run}")  # the catalog entry; the files stay

    def close(self, name: str) -> DataFrame:
        """All rows of all runs as one table."""
        runs = [run for level in self.levels for run in level]
        rows = staged(self._union(runs), name)
        self._forget(runs)
        return rows


def line_key(line: Column) -> Column:
    """The line without white space around it and with A-Z in lower case."""
    upper = "".join(map(chr, range(65, 91)))
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), upper, upper.lower())


def _documents(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("_doc"),
                       F.xxhash64(text).alias("_text"), F.split(text, "\n").alias("lines"))


def newest_holders(lines: DataFrame, min_docs: int, batches: int) -> DataFrame:
    """Hash, newest document (_keeper) and number of lines (copies) of every line found in ``min_docs`` documents.

    Documents come in ``batches`` by their ids, the newest first, so the batch that
    first meets a line holds its newest document.
    """
    places = [i / batches for i in range(1, batches)]
    limits = lines.agg(F.percentile_approx("_doc", places, 1000)).first()[0] or []
    batch = reduce(lambda n, limit: n + (F.col("_doc") <= limit).cast("int"), sorted(set(limits)), F.lit(0))
    held = lines.groupBy(*HASH, "_doc").agg(F.count("*").alias("copies"))
    met = staged(held.groupBy(*HASH, batch.alias("batch")).agg(
        F.count("*").alias("docs"), F.sum("copies").alias("copies"), F.max("_doc").alias("_keeper")), "lines-by-batch")
    repeated = met.groupBy(*HASH).agg(F.sum("docs").alias("docs"), F.sum("copies").alias("copies")) \
        .filter(F.col("docs") >= min_docs).drop("docs")
    met = staged(met.drop("docs", "copies").join(repeated, HASH), "repeated-lines")
    runs = LineRuns(lines.sparkSession)
    for number in range(len(set(limits)) + 1):
        runs.add(met.filter(F.col("batch") == number).drop("batch"))
    return runs.close("line-keepers")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 8) -> DataFrame:
    """Texts without the lines that other documents repeat.

    A line of at least ``min_chars`` characters found in at least ``min_docs`` documents
    stays only in the one with the largest doc_id, there as often as it occurs. Lines are
    compared by line_key. Returns doc_id, text, n_lines (before) and n_dropped. A null
    text is one empty line. Rows that share a doc_id are one document, and so are rows
    without one, which count as the oldest.
    """
    key = line_key(F.col("line"))
    lines = staged(_documents(docs).select("_doc", "_text", F.posexplode("lines").alias("at", "line"))
                   .select("_doc", "_text", "at", key.alias("key")).filter(F.char_length("key") >= min_chars)
                   .select("_doc", "_text", "at", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("hash2")),
                   "line-hashes")
    keepers = newest_holders(lines, min_docs, batches)
    dropped = (join_counted(lines, keepers, HASH, "copies", lines.count()).filter("_doc <> _keeper")
               .groupBy("_doc", "_text").agg(F.sort_array(F.collect_set("at")).alias("dropped")))
    cut = F.coalesce("dropped", F.array().cast("array<int>"))
    starts = F.concat(F.array(F.lit(0)), F.transform(cut, lambda at: at + 1))
    ends = F.concat(cut, F.array(F.size("lines")))
    kept = F.flatten(F.zip_with(starts, ends, lambda start, end: F.slice("lines", start + 1, end - start)))
    return _documents(docs).join(dropped, ["_doc", "_text"], "left").select(
        "doc_id", F.array_join(kept, "\n").alias("text"), F.size("lines").cast("long").alias("n_lines"),
        F.size(cut).cast("long").alias("n_dropped"))
