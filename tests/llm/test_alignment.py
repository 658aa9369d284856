"""Tokens of two tokenizers against a plain pairing of their byte ranges. Texts are made up for the test."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventflow.llm.queries import PIECES, TOKENIZER
from eventflow.llm.token_alignment import align_documents, aligned_blocks, byte_alphabet, shared_ends, unpack

TEXTS = [None, "", " ", "a", "Hello world, hello World!", "  two  spaces \n and\n\nlines ", "naïve café — 東京都は大きい 🙂🙂", "tab\there\r\n x",
         "a▁b", "<|endoftext|> and </s> <0x41>", "Donaudampfschifffahrtsgesellschaft " * 40, "x" * 3000, "Hello world, hello World!", " lead", "\x00\x1f odd"]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (TOKENIZER, PIECES)]


def spans(tokens):
    end = 0
    for token in tokens:
        yield end, end + len(token)
        end += len(token)


def paired(text, tokenizer, pieces, names):
    """Ids of both sides, groups as text and linked ids; nothing for texts that do not read back."""
    if not text:
        return [], [], [], []
    alphabet = byte_alphabet()
    a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    a_tokens = [bytes(alphabet[c] for c in names[i]) for i in a]
    b_tokens = [bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i)
                else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(a_tokens) == b"".join(b_tokens) == (" " + text).encode():
        return [], [], [], []
    a_spans, b_spans = list(spans(a_tokens)), list(spans(b_tokens))
    groups, start = [], 0
    for end in sorted({e for _, e in a_spans} & {e for _, e in b_spans}):
        inside = [",".join(str(i) for i, (s, _) in zip(ids, where) if start <= s < end) for ids, where in ((a, a_spans), (b, b_spans))]
        groups.append("|".join(inside))
        start = end
    links = [(i, j) for i, (s, e) in zip(a, a_spans) for j, (t, f) in zip(b, b_spans) if s < f and t < e]
    return a, b, groups, links


def test_groups_and_links_equal_plain_pairing(documents, paths):
    tokenizer, pieces = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    tokenizer.encode_special_tokens = True
    names = {i: token for token, i in tokenizer.get_vocab().items()}
    found = [paired(text, tokenizer, pieces, names) for text in TEXTS]
    counts = Counter(pair for *_, links in found for pair in links)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    want = Counter((i % 12, len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
                    len(links), sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links))
                   for i, (a, b, groups, links) in enumerate(found))
    docs = documents(*((i % 12, text) for i, text in enumerate(TEXTS)))  # some ids repeat
    assert Counter(map(tuple, align_documents(docs, *paths).collect())) == want
    assert align_documents(docs.limit(0), *paths).count() == 0


def test_words_of_a_block_are_packed(documents, paths):
    block = aligned_blocks(documents((0, "the same few words " * 5000)), *paths).select("words", F.octet_length("words").alias("size")).first()
    assert block.size < 5000
    assert unpack(bytes(block.words))[:8].tolist() == [0, 1, 2, 3, 0, 1, 2, 3]


def test_common_ends():
    def ends(a, b, lengths):
        return shared_ends(np.array(a), np.array(b), np.array(lengths)).tolist()

    assert ends([3, 7], [5, 7], [2]) == [2]
    assert ends([1, 2, 3, 9], [3, 4, 5, 9], [4]) == [3, 4]
    assert ends([4], [1, 2, 3, 4], [1]) == [1]
    random = np.random.default_rng(1)
    for _ in range(200):
        a, b = (np.append(np.flatnonzero(random.random(60) < share), 60) for share in random.random(2))
        assert ends(a, b, [len(a)]) == (np.flatnonzero(np.isin(a, b)) + 1).tolist()
