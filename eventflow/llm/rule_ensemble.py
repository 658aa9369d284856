"""Document quality as a sparse ensemble of readable rules.

Shallow trees propose conjunctions of limits on text statistics. A lasso logistic
regression keeps few of them, with weights, and the sum becomes one Spark expression.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import add, and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.arrow import map_texts
from eventflow.llm.staging import checkpointed

STATISTICS = ("words", "word_length", "symbols", "capitals", "digits", "marks", "bars", "distinct_words", "repeated_lines",
              "line_words")
CLASSES = {"symbols": b"#*$%&<>@^~=+_\\{}[]", "capitals": bytes(range(65, 91)), "digits": b"0123456789", "marks": b".,;:!?",
           "bars": b"|"}
CONTINUATION = bytes(range(0x80, 0xC0))
CONDITION = re.compile(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)")
MAX_TRAINING_ROWS = 20_000

Condition = tuple[int, str, float]


def statistics(text: bytes) -> tuple[float, ...]:
    """Values of STATISTICS; shares are of all code points outside white space."""
    words = text.split()
    joined = b"".join(words)
    chars = max(1, len(joined.translate(None, CONTINUATION)))
    shares = [(len(joined) - len(joined.translate(None, members))) / chars for members in CLASSES.values()]
    lines = [line for line in text.split(b"\n") if line.strip()]
    n, n_lines = max(1, len(words)), max(1, len(lines))
    return (float(len(words)), chars / n, *shares, len(set(words)) / n, 1 - len(set(lines)) / n_lines, len(words) / n_lines)


def tree_rules(description: str) -> set[tuple[Condition, ...]]:
    """Every path from the root to a node of the described trees, as sorted conditions."""
    rules, path = set(), []
    for line in description.splitlines():
        if match := CONDITION.match(line):
            del path[len(match[1]):]
            path += [None] * (len(match[1]) - len(path)) + [(int(match[2]), match[3], float(match[4]))]
            rules.add(tuple(sorted(c for c in set(path) if c)))
    return rules


def holds(rule: tuple[Condition, ...]) -> Column:
    return reduce(and_, (F.col(STATISTICS[i]) <= limit if sign == "<=" else F.col(STATISTICS[i]) > limit
                         for i, sign, limit in rule))


def fit_rules(labelled: DataFrame, trees: int = 20, depth: int = 3, lasso: float = 0.001) -> Column:
    """Probability of label 1 as an expression over STATISTICS columns.

    ``labelled`` has those columns and label (0.0 or 1.0). With labels of one kind,
    or none, the probability is their share, or one half.
    """
    counts = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        return F.lit(float(next(iter(counts), 0.5)))
    numbers = labelled.select("label", array_to_vector(F.array(*STATISTICS)).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, subsamplingRate=0.7).fit(numbers)
    rules = sorted(tree_rules(forest.toDebugString))
    if not rules:
        return F.lit(counts[1.0] / sum(counts.values()))
    held = labelled.select("label", array_to_vector(F.array(*(holds(r).cast("double") for r in rules))).alias("features"))
    model = LogisticRegression(elasticNetParam=1.0, regParam=lasso, maxIter=50).fit(held)
    terms = [F.when(holds(rule), float(w)).otherwise(0.0) for rule, w in zip(rules, model.coefficients) if w]
    return 1 / (1 + F.exp(-reduce(add, terms, F.lit(float(model.intercept)))))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3,
                  max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Score every document: doc_id, held_out, score and predicted (score >= threshold).

    Labels of a fifth of the documents, chosen by a checksum of doc_id, are held out.
    Of the others at most ``max_training_rows`` are learned from, picked by hash, which
    bounds the model's cost; all documents are scored. Null and empty texts have
    statistics of zero and are scored like any other. Documents without an id are held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    measured = checkpointed(map_texts(docs, "text", ["doc_id"], statistics, ", ".join(f"{s} double" for s in STATISTICS))
                            .withColumn("held_out", held_out))
    known = labels.filter("quality IN (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
    sample = measured.filter("NOT held_out").join(known, "doc_id") \
        .orderBy(F.xxhash64("doc_id"), "label").limit(max_training_rows).select("label", *STATISTICS)
    score = fit_rules(checkpointed(sample))
    return measured.select("doc_id", "held_out", score.alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
