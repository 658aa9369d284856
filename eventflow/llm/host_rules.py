"""Quality rules on documents and on the hosts they come from.

A document is judged by its own text. Rule failures are also counted by host: the more
documents of a host fail a rule, the less that rule allows the others. A host with few
documents says little, so its failure rates are shrunk towards those of all hosts with
a beta prior fitted to the hosts themselves.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.arrow import map_texts
from eventflow.llm.staging import checkpointed

SYMBOLS = b"#*$%&|<>"
STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
REPEAT_WINDOW = 8
CONTINUATION = bytes(range(0x80, 0xC0))



def text_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """Counts of words, their code points, symbols, repeated lines and words in repeated windows."""
    words = text.split()
    joined = b"".join(words)
    word_chars = len(joined.translate(None, CONTINUATION))
    n_symbols = len(joined) - len(joined.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(words), word_chars, n_symbols, len(lines) - len(set(lines)), words_in_repeats(words)


def words_in_repeats(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words covered by windows of ``window`` words that occur twice or more."""
    windows = list(zip(*(words[i:] for i in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered, end = 0, 0
    for at, key in enumerate(windows):
        if times[key] > 1:
            covered += at + window - max(at, end)
            end = at + window
    return covered


def host_rules() -> dict[str, Column]:
    """Failures that count against a host."""
    return {"base": F.col("base_failed"), "symbols": symbols_exceed(F.lit(1.0)), "lines": lines_exceed(F.lit(1.0))}


def symbols_exceed(allowance: Column) -> Column:
    """More than a tenth of the characters are symbols; ``allowance`` scales the tenth."""
    return 10 * F.col("n_symbols") > allowance * F.col("word_chars")


def lines_exceed(allowance: Column) -> Column:
    """More than one repeated line for ten words; ``allowance`` scales the limit."""
    return 10 * F.col("n_dup_lines") > allowance * F.col("n_words")


def shrunk_rates(judged: DataFrame, host: str, rules: dict[str, Column]) -> DataFrame:
    """Posterior mean failure rate of each rule by host, and what the rule allows there.

    The allowance is 1 up to the common failure rate and falls to 0 at a host where
    every document fails.

    The beta prior has the mean of all documents and the spread between hosts that
    sampling does not explain (method of moments). Hosts that do not differ get a
    strong prior, which pulls all of them to the common rate.
    """
    hosts = judged.groupBy(host).agg(F.count("*").alias("n"), *(F.sum(rule.cast("long")).alias(f"{name}_failed")
                                                                for name, rule in rules.items()))
    hosts = checkpointed(hosts)
    totals = hosts.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("n2"), F.count("*").alias("hosts"),
                       *(F.sum(f"{name}_failed").alias(name) for name in rules),
                       *(F.sum(F.pow(F.col(f"{name}_failed"), 2) / F.col("n")).alias(f"{name}_squares")
                         for name in rules)).first()
    rates = []
    for name in rules:
        alpha, beta = beta_prior(totals["n"] or 0, totals["n2"] or 0, totals["hosts"], totals[name] or 0,
                                 totals[f"{name}_squares"] or 0.0)
        rate = (F.col(f"{name}_failed") + alpha) / (F.col("n") + alpha + beta)
        rates += [rate.alias(f"{name}_rate"),
                  F.least(F.lit(1.0), (1 - rate) * ((alpha + beta) / beta)).alias(f"{name}_allowance")]
    return hosts.select(host, F.col("n").alias("n_host_docs"), *rates)


def beta_prior(n: int, n_squared: int, hosts: int, failed: int, squares: float,
               strongest: float = 1e6) -> tuple[float, float]:
    """Alpha and beta from document counts, failures and the sum of failed^2 / n over hosts."""
    if not n:
        return 1.0, 1.0
    mean = min(max(failed / n, 1e-6), 1 - 1e-6)
    between = squares - n * mean * mean - (hosts - 1) * mean * (1 - mean)
    variance = between / max(n - n_squared / n, 1e-9)
    strength = mean * (1 - mean) / variance - 1 if variance > 0 else strongest
    strength = min(max(strength, 1.0), strongest)
    return mean * strength, (1 - mean) * strength


def judge_documents(docs: DataFrame, host: str = "source", min_words: int = 20, max_repeat_percent: int = 30,
                    max_host_rate: float = 0.8) -> DataFrame:
    """Statistics and verdict of every document.

    base_failed: fewer than ``min_words`` words, or more than ``max_repeat_percent``
    of them in repeated eight-word windows. symbols_failed and lines_failed: more
    symbols or repeated lines than the rule allows at the document's host.
    host_failed: some rule's shrunk failure rate at the host exceeds
    ``max_host_rate``. kept: none of these. A null text has no words. Documents
    without a host form one host of their own.
    """
    measured = map_texts(docs.withColumn("_host", F.coalesce(F.col(host).cast("string"), F.lit(""))), "text",
                         ["doc_id", "_host"], text_statistics, STATISTICS)
    judged = checkpointed(measured.withColumn(
        "base_failed", (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))))
    rates = shrunk_rates(judged, "_host", host_rules())
    worst = F.greatest(*(F.col(f"{name}_rate") for name in host_rules()))
    hosts = rates.select("_host", "symbols_allowance", "lines_allowance", worst.alias("host_rate"),
                         (worst > max_host_rate).alias("host_failed"))
    failed = judged.join(hosts, "_host").withColumn("symbols_failed", symbols_exceed(F.col("symbols_allowance"))) \
        .withColumn("lines_failed", lines_exceed(F.col("lines_allowance")))
    kept = ~(F.col("base_failed") | F.col("symbols_failed") | F.col("lines_failed") | F.col("host_failed"))
    return failed.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        kept.alias("kept"), "host_rate", "host_failed", "symbols_failed", "lines_failed")
