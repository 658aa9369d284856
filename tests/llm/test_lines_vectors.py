"""Repeated lines and whitened vectors against plain versions. All rows are made up for the test."""

import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from eventflow.llm.line_dedup import NO_ID, drop_repeated_lines
from eventflow.llm.staging import join_counted
from eventflow.llm.whitening import usable_vectors, whiten, whole_numbers

SHARED = [f"Shared sentence number {i} that is long enough to count, with É." for i in range(6)]


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\f\r"))


def without_repeats(rows):
    held = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(NO_ID if doc_id is None else doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 40 or len(held[key(line)]) < 5
                or max(held[key(line)]) == (NO_ID if doc_id is None else doc_id)]
        yield doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)


def test_repeated_lines_stay_in_the_newest_document(documents):
    random.seed(3)
    rows = [(None, None), (None, SHARED[0]), (None, SHARED[1] + "\n"), (3, ""), (4, "\n\n"), (5, "word " * 50_000), (-7, SHARED[2])]
    for i in range(120):
        lines = [random.choice(["  {}\t", "{}", "{}\r"]).format(random.choice([s, s.upper(), s.swapcase()]))
                 for s in random.choices(SHARED[:4], k=i % 5)] + [f"own line {i} " + "x" * 40, "short"]
        rows.append((i % 97, "\n".join(random.sample(lines, len(lines)))))
    rows += [(200 + i, SHARED[4]) for i in range(4)] + [(300 + i, SHARED[5]) for i in range(5)] + [rows[-1]] * 2
    docs = documents(*rows)
    assert Counter(map(tuple, drop_repeated_lines(docs, batches=20).collect())) == Counter(without_repeats(rows))
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_frequent_keys_join_like_others(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") < 3000, 0).otherwise(F.col("id") % 1500).alias("k")).cache()
    counted = rows.filter("k <> 7").groupBy("k").agg(F.count("*").alias("n"))
    joined = join_counted(rows, counted, ["k"], "n", 5000)
    assert joined.count() == 5000 - rows.filter("k = 7").count()
    assert joined.groupBy("k").agg(F.count("*").alias("c"), F.max("n").alias("n")).filter("c <> n").count() == 0


def test_whitened_vectors(spark):
    generator = np.random.default_rng(5)
    made = [[float(v) for v in generator.normal(size=6) * range(1, 7)] for _ in range(60)] + [[0.5] * 6] * 40
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0]]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(made + odd)], "vec_id long, v array<double>, component string")
    vectors = usable_vectors(table, "v").select("vec_id", whole_numbers(F.col("v")).alias("x"))
    x = np.floor(np.array(made) * 1024).astype(np.int64) + 100_000
    for count_copies, fit in ((True, x), (False, np.unique(x, axis=0))):
        rows = whiten(vectors, "x", 3, count_copies).orderBy("vec_id", "component").collect()
        centred = (len(fit) * fit - fit.sum(axis=0)) / len(fit)
        values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
        want = (x - fit.mean(axis=0)) @ directions[:, :-4:-1] / np.sqrt(values[:-4:-1])
        got = np.array([r.whitened for r in rows]).reshape(-1, 3)
        assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-8)
        assert {r.n for r in rows} == {len(fit)} and rows[0].identity_error < 1e-9
        assert [r.deviation for r in rows[::3]] == np.square(len(fit) * x - fit.sum(axis=0)).sum(axis=1).tolist()
        assert np.allclose([r.explained for r in rows[:3]], values[:-4:-1] / values.sum())
    assert whiten(vectors.filter("vec_id >= 60"), "x").count() == 0 and whiten(vectors.limit(0), "x").count() == 0
