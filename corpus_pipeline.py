"""From raw documents to token files for training, in five stages.

Every stage works on all documents that the one before kept, written as Parquet in
between. Run it with ``run(spark, folder)`` on a folder that holds ``documents`` and
``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm import decontamination, host_rules, mixing, simhash, token_files
from eventflow.llm.queries import TOKENIZER, describe_corpus, table
from eventflow.llm.staging import keep_documents, staged
from eventflow.session import new_work_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject, by their own text or their host."""
    return keep_documents(docs, host_rules.judge_documents(docs).filter("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return simhash.one_of_each(docs, shingle_words=3, max_bits=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    report = decontamination.contamination_report(docs, table(spark, folder, "benchmark"))
    return keep_documents(docs, report.filter("NOT contaminated"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep all documents and add mix_position, the order that holds the target weights.

    Rows that share a doc_id, or have none, share the first of their places.
    """
    places = mixing.mix_sources(docs).groupBy(F.col("doc_id").alias("_placed_id")).agg(F.min("mix_position").alias("mix_position"))
    return docs.drop("mix_position").join(places, F.col("doc_id").eqNullSafe(F.col("_placed_id"))).drop("_placed_id")


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files in mixed order (by doc_id where documents were not mixed) and describe what reads back."""
    path = new_work_dir(spark, "token-corpus")
    order = "mix_position" if "mix_position" in docs.columns else "doc_id"
    token_files.write_corpus(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), path, order)
    return describe_corpus(token_files.read_corpus(spark, path))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the contents of the token files by document."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
