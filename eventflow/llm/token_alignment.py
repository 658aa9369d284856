"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes. Where both end a token, the text can be divided: a
common end near the middle is found by bisection, both halves are divided in turn, and
what has no common end inside is one group. Tokens whose bytes overlap are linked, and
how often two ids are linked in the whole corpus tells which id is the other's usual
counterpart. Texts repeat their words, and both tokenizers always end a token before a
word, so every worker divides a word once and remembers the result.
"""

from __future__ import annotations

import gc
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eventflow.llm.staging import staged

# Spark reads thousands of rows at once, but never past the end of a row group, so this bounds what blocks take in memory.
ROW_GROUP_BYTES = 16_000_000
BLOCK_BYTES = 1_000_000  # text aligned at once; longer documents are a block of their own
MEMO_WORDS = 50_000
WORDS_PER_TEXT = 256
LONGEST_IN_MEMO = 64
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
# A space before which both tokenizers always end a token: it follows no space and is followed by a visible character.
SHARED_CUT = re.compile(r"(?<! ) (?=\S)")
COLUMNS = ["block", "doc_ids", "n_a", "n_b", "n_groups", "n_links", "n_words", "groups", "words", "word_links", "links", "pairs"]
BLOCK_SCHEMA = ("block long, doc_ids array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, "
                "n_links array<bigint>, n_words array<bigint>, groups array<string>, words binary, word_links binary, "
                "links binary, pairs array<struct<a:int,b:int,n:bigint>>")
_loaded: dict[tuple[str, bytes], Aligner] = {}


def byte_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves, all other bytes for the characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def shared_ends(a_ends: np.ndarray, b_ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Numbers of tokens of the first side up to each common end, in order.

    ``a_ends`` and ``b_ends`` are the ascending byte offsets at which tokens end. The text
    consists of stretches of ``lengths`` tokens of the first side, which both sides end
    together. Every stretch is divided at the common end nearest to its middle, which is
    looked up in ``b_ends`` by bisection, and the halves are divided in turn. All
    stretches take their steps at once.
    """
    ends = np.cumsum(lengths)
    cuts, low, high = [ends], ends - lengths, ends - 1  # the tokens from low to before high may have a common end
    tries = np.zeros_like(low)
    while len(low):
        middle, away = (low + high) // 2, (tries + 1) // 2
        at = np.where(tries % 2, middle + away, middle - away)
        inside = (low <= at) & (at < high)
        end = a_ends[np.where(inside, at, 0)]
        found = inside & (b_ends[np.searchsorted(b_ends, end)] == end)
        cuts.append(at[found] + 1)
        left = ~found & (away <= np.maximum(middle - low, high - middle))
        low, high, tries = (np.concatenate(parts) for parts in (
            (low[found], at[found] + 1, low[left]), (at[found], high[found], high[left]),
            (np.zeros(2 * np.count_nonzero(found), tries.dtype), tries[left] + 1)))
        open_ = low < high
        low, high, tries = low[open_], high[open_], tries[open_]
    return np.sort(np.concatenate(cuts))


def group_texts(a_names: list[str], b_names: list[str], a_cuts: np.ndarray, b_cuts: np.ndarray) -> list[str]:
    """Every group as ``a1,a2|b1``, with the ids of both sides in order."""
    texts, a0, b0 = [], 0, 0
    for a1, b1 in zip(a_cuts.tolist(), b_cuts.tolist()):
        if a1 - a0 == 1 == b1 - b0:
            texts.append(f"{a_names[a0]}|{b_names[b0]}")
        else:
            texts.append(f"{','.join(a_names[a0:a1])}|{','.join(b_names[b0:b1])}")
        a0, b0 = a1, b1
    return texts


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all tokens of both sides that share a byte, in order."""
    a_starts = np.concatenate([np.zeros_like(a_ends[:1]), a_ends[:-1]])
    first = np.searchsorted(b_ends, a_starts, side="right")
    count = np.searchsorted(b_ends, a_ends) - first + 1
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(np.arange(len(a_ends)), count), np.repeat(first, count) + within


class Word(NamedTuple):
    """A stretch of text between shared cuts. It has no tokens if it does not read back from both tokenizers."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: bytes  # linked pairs of ids, each as one 64-bit number


class Aligner:
    """Aligns texts of a byte-level tokenizer (A) and a SentencePiece model (B)."""

    def __init__(self, definition: str, model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core
        self.tokenizer, self.model = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
        self.tokenizer.encode_special_tokens = True
        alphabet = byte_alphabet()
        vocabulary = self.tokenizer.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(map(alphabet.__getitem__, token))
        names = list(map(self.model.id_to_piece, range(self.model.get_piece_size())))
        self.b_bytes = [bytes([int(name[3:-1], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        if any(b" " in piece.lstrip(b" ") for piece in self.b_bytes):
            raise ValueError("the SentencePiece model joins words, so texts cannot be cut before them")
        self.a_sizes, self.b_sizes = (np.array(list(map(len, tokens))) for tokens in (self.a_bytes, self.b_bytes))
        self.names = list(map(str, range(max(len(self.a_bytes), len(self.b_bytes)))))
        self.memo: dict[str, Word] = {}

    def cut(self, text: str) -> list[str]:
        """The stretches of " " + text between shared cuts, in order."""
        whole = " " + text
        if not LOOSE_SPACE.search(whole):
            return whole.split(" ")[1:]
        first, *rest = SHARED_CUT.split(whole)
        return [first[1:], *rest] if first else rest

    def align_words(self, words: list[str]) -> list[Word]:
        """Every word with a space before it."""
        new = [w for w in words if w not in self.memo]
        # Many words are encoded as one text. One with white space at an end could change its neighbours, so it stays alone.
        plain = [w for w in new if w and not (w[0].isspace() or w[-1].isspace())]
        made = self._align([plain[at:at + WORDS_PER_TEXT] for at in range(0, len(plain), WORDS_PER_TEXT)])
        if len(plain) < len(new):
            made |= self._align([[w] for w in new if w not in made])
        aligned = [made.get(w) or self.memo[w] for w in words]
        if len(self.memo) < MEMO_WORDS:
            self.memo.update((w, found) for w, found in made.items() if len(w) <= LONGEST_IN_MEMO)
        return aligned

    def _align(self, texts: list[list[str]]) -> dict[str, Word]:
        joined = [" ".join(words) for words in texts]
        coded = self.tokenizer.encode_batch_fast([" " + text for text in joined], add_special_tokens=False)
        a_parts, b_parts, whole, doubtful = [], [], [], []
        for words, text, a_text, b in zip(texts, joined, coded, self.model.encode(joined, num_threads=1)):
            a = a_text.ids
            same = b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b)) == b" " + text.encode()
            if same:
                a_parts.append(a)
                b_parts.append(b)
                whole += words
            else:
                doubtful.append(words)
        made = {}
        for words in doubtful:
            made |= self._align([[w] for w in words]) if len(words) > 1 else {words[0]: Word(0, 0, 0, "", b"")}
        if not whole:
            return made
        a, b = (np.fromiter(chain.from_iterable(parts), np.int64) for parts in (a_parts, b_parts))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        word_ends = np.cumsum(pc.binary_length(pa.array(whole, pa.string())).to_numpy() + 1)
        a_to, b_to = np.searchsorted(a_ends, word_ends) + 1, np.searchsorted(b_ends, word_ends) + 1
        cuts = shared_ends(a_ends, b_ends, np.diff(a_to, prepend=0))
        a_names, b_names = (list(map(self.names.__getitem__, chain.from_iterable(parts))) for parts in (a_parts, b_parts))
        groups = group_texts(a_names, b_names, cuts, np.searchsorted(b_ends, a_ends[cuts - 1]) + 1)
        a_at, b_at = overlaps(a_ends, b_ends)
        links = (a[a_at] * len(self.b_bytes) + b[b_at]).tobytes()
        places = zip(*([0, *ends.tolist()] for ends in (
            a_to, b_to, np.searchsorted(cuts, a_to) + 1, 8 * np.searchsorted(a_at, a_to))))
        before = next(places)
        for word, after in zip(whole, places):
            (a0, b0, g0, l0), (a1, b1, g1, l1) = before, after
            made[word] = Word(a1 - a0, b1 - b0, g1 - g0, ";".join(groups[g0:g1]), links[l0:l1])
            before = after
        return made

    def align_block(self, texts: list[str | None], digests: bool) -> dict[str, pa.Array]:
        """One row that describes all texts, in the columns of BLOCK_SCHEMA from n_a on."""
        places: dict[str, int] = {}
        used = [[places.setdefault(w, len(places)) for w in self.cut(text)] if text else [] for text in texts]
        words = self.align_words(list(places))
        broken = {i for i, word in enumerate(words) if not word.n_a}
        if broken:
            used = [[] if broken.intersection(at) else at for at in used]
        counts = np.array([(w.n_a, w.n_b, w.n_groups, len(w.links) // 8) for w in words], np.int64).reshape(-1, 4)
        flat = np.fromiter(chain.from_iterable(used), np.int64)
        n_words = np.array(list(map(len, used)), np.int64)
        sums = _sums(counts[flat], n_words)
        pairs, links = np.unique(np.frombuffer(b"".join(w.links for w in words), np.int64), return_inverse=True)
        times = np.repeat(np.bincount(flat, minlength=len(words)), counts[:, 3])
        n = np.bincount(links, times, minlength=len(pairs)).astype(np.int64)
        found = pa.StructArray.from_arrays([pa.array(pairs // len(self.b_bytes), pa.int32()),
                                            pa.array(pairs % len(self.b_bytes), pa.int32()), pa.array(n)], names=["a", "b", "n"])
        groups_of = [w.groups for w in words]
        groups = (";".join([groups_of[i] for i in at]) for at in used)
        if digests:
            groups = (sha256(text.encode()).hexdigest() if text else "" for text in groups)
        values = {"n_a": sums[:, 0], "n_b": sums[:, 1], "n_groups": sums[:, 2], "n_links": sums[:, 3], "n_words": n_words,
                  "groups": pa.array(list(groups), pa.string()),
                  "pairs": found}
        packed = {"words": flat, "word_links": counts[:, 3], "links": links}
        return {name: pa.ListArray.from_arrays([0, len(v)], v if isinstance(v, pa.Array) else pa.array(v)) for name, v in values.items()} | {
            name: pa.array([pack(v)], pa.binary()) for name, v in packed.items()}


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers below 2**31 in a small room; as arrays, Spark would hold every one of them several times."""
    return zlib.compress(numbers.astype("<i4").tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), "<i4")


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums over consecutive stretches of rows, which may be empty."""
    total = np.concatenate([np.zeros_like(values[:1], shape=(1, *values.shape[1:])), np.cumsum(values, axis=0)])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


def worker_aligner(definition: str, model: bytes) -> Aligner:
    """One aligner per pair of tokenizers and Python worker, kept between tasks."""
    if (definition, model) not in _loaded:
        _loaded[definition, model] = Aligner(definition, model)
    return _loaded[definition, model]


def aligned_blocks(docs: DataFrame, tokenizer_path: str, pieces_path: str, digests: bool = False,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents aligned in blocks: one row for each block, with an entry for each document.

    ``groups`` are the aligned ids as text, like ``a1,a2|b1;a3|b2,b3``, or SHA-256 ``digests`` of it. ``pairs`` are the distinct
    linked ids of the block and how many links hold them. ``words`` are the distinct words
    of each document in turn, ``links`` the places in ``pairs`` of each word's links, both packed.
    """
    context = docs.sparkSession.sparkContext
    definition = context.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    model = context.broadcast(Path(pieces_path).read_bytes())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_aligner(definition.value, model.value)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            read = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            edges = [0, *(np.flatnonzero(np.diff(read // block_bytes)) + 1).tolist(), batch.num_rows]
            for start, end in zip(edges, edges[1:]):
                if start < end:
                    rows = batch.slice(start, end - start)
                    gc.disable()  # a block makes very many small objects and no cycles
                    try:
                        described = aligner.align_block(rows.column(1).to_pylist(), digests)
                    finally:
                        gc.enable()
                    row = {"block": pa.array([block]), "doc_ids": pa.array([rows.column(0).to_pylist()], pa.list_(pa.int64())), **described}
                    yield pa.RecordBatch.from_arrays([row[name] for name in COLUMNS], names=COLUMNS)
                    block += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, BLOCK_SCHEMA)


def priced_pairs(blocks: DataFrame) -> DataFrame:
    """block, and for each of its pairs the links of the whole corpus that hold it and whether no other id of A has more."""
    pairs = blocks.select("block", F.posexplode("pairs").alias("at", "pair")).select("block", "at", "pair.*")
    counts = pairs.groupBy("a", "b").agg(F.sum("n").alias("count")) \
        .withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))  # at most one row per id of A
    return (pairs.join(counts, ["a", "b"]).groupBy("block")
            .agg(F.sort_array(F.collect_list(F.struct("at", "count", "best"))).alias("priced"))
            .select("block", "priced.count", "priced.best"))


def align_documents(docs: DataFrame, tokenizer_path: str, pieces_path: str, digests: bool = True) -> DataFrame:
    """Align all documents and weigh their links by how often the corpus links the same ids.

    Returns doc_id, n_a and n_b (tokens), n_groups, groups (as aligned_blocks returns them), n_links, n_best (links whose pair is the most frequent of its id of B, ties
    included) and count_sum (of the pairs' counts, over the links). A text that is null or
    empty, or that does not read back from both tokenizers, has zeros and an empty digest.
    Every row is aligned on its own, also where rows share a doc_id or have none.
    """
    blocks = staged(aligned_blocks(docs, tokenizer_path, pieces_path, digests), "token-alignment",
                    **{"parquet.block.size": ROW_GROUP_BYTES})
    columns = ("doc_ids", "n_a", "n_b", "n_groups", "groups", "n_links")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                words, word_links, links = (unpack(batch.column(name)[at].as_py()) for name in ("words", "word_links", "links"))
                row = {name: batch.column(name).slice(at, 1).flatten() for name in (*columns, "n_words", "best", "count")}
                n_words, best, count = (row[name].to_numpy(zero_copy_only=False) for name in ("n_words", "best", "count"))
                values = np.stack([best.astype(np.int64), count.astype(np.int64)], axis=1)
                sums = _sums(_sums(values[links], word_links)[words], n_words)
                yield pa.RecordBatch.from_arrays(
                    [*(row[name] for name in columns), pa.array(sums[:, 0]), pa.array(sums[:, 1])],
                    names=["doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"])

    return (blocks.join(priced_pairs(blocks), "block", "left")
            .select(*columns, "words", "word_links", "links", "n_words", "best", "count")
            .mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, groups string, n_links long, n_best long, "
                             "count_sum long"))
