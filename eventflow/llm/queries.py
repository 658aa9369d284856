"""Corpus preparation over a folder of tables, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm import (decontamination, host_rules, html, licenses, line_dedup, mixing, rule_ensemble, sharding, simhash,
                           token_alignment, token_files, whitening)
from eventflow.session import new_work_dir

TOKENIZER = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together."""
    return sharding.shard_documents(table(spark, folder, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def token_corpus(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as coded token files and describe what reads back, by document."""
    path = new_work_dir(spark, "token-corpus")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    token_files.write_corpus(table(spark, folder, "documents"), tokenizer, path)
    return describe_corpus(token_files.read_corpus(spark, path))


def describe_corpus(corpus: DataFrame) -> DataFrame:
    return corpus.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.crc32("ids").alias("ids_crc32"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats ten consecutive words of a benchmark item."""
    return decontamination.contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics and verdict of every document, bad hosts included."""
    return host_rules.judge_documents(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a corpus that interleaves the sources at their target weights."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, two differing bits."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html.extract_pages(table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return rule_ensemble.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families named in every document."""
    return licenses.document_licenses(table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    models = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_alignment.align_documents(table(spark, folder, "documents"), os.path.join(models, TOKENIZER),
                                           os.path.join(models, PIECES)).withColumnRenamed("groups", "groups_sha256")


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that newer documents repeat, as a digest."""
    return line_dedup.drop_repeated_lines(table(spark, folder, "documents")) \
        .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All usable embeddings on their eight directions of largest variance."""
    usable = whitening.usable_vectors(table(spark, folder, "embeddings"), "embedding")
    return whitening.whiten(usable.select("vec_id", whitening.whole_numbers(F.col("embedding")).alias("x")), "x")
