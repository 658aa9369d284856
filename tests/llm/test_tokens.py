import os
import zlib
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventflow.llm.huffman import Code, limited_lengths
from eventflow.llm.queries import TOKENIZER, describe_corpus, token_corpus
from eventflow.llm.token_files import read_corpus, write_corpus
from eventflow.llm.tokenizer import PieceEncoder
from eventflow.session import new_work_dir

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_piecewise_ids_equal_whole_text_ids(plain):
    random = Random(1)
    texts = ["", " ", "a  b", "a \n b", "x  \n\n  y z", "don't  'll 's", "　 x", " <|endoftext|> a", "\r\n \r\n a",
             "tail "]
    texts += ["".join(random.choice(" \n\ta1.'s é\x1f \x85_Ġ") for _ in range(random.randrange(25))) for _ in range(3000)]
    with open(TOKENIZER_PATH, encoding="utf-8") as file:
        encoder = PieceEncoder(file.read(), memo_pieces=500)
    for _ in range(2):
        assert [np.frombuffer(ids, "<u2").tolist() for ids in encoder.encode(texts)] == [plain(t) for t in texts]


def test_code_lengths_are_optimal_and_limited():
    assert sorted(limited_lengths(np.array([1, 1, 2, 4, 8]), 10).tolist()) == [1, 2, 3, 4, 4]
    lengths = limited_lengths(np.array([1, 1, 2, 4, 8, 16, 32, 64]), 4)
    assert lengths.max() == 4 and sum(2.0 ** -int(n) for n in lengths) == 1
    with pytest.raises(ValueError):
        limited_lengths(np.ones(5), 2)


@pytest.mark.parametrize("n, vocabulary", [(0, 1), (1, 1), (500, 1), (128, 3), (100_000, 5000)])
def test_code_round_trip(n, vocabulary):
    ids = (np.random.default_rng(n).zipf(1.3, n) % vocabulary).astype(np.uint16)
    symbols, counts = np.unique(np.append(ids, 0), return_counts=True)
    code = Code.of_counts(symbols.tolist(), counts.tolist(), 14)
    data, checkpoints = code.encode(ids)
    again = Code.of_lengths(code.symbols[::-1], code.lengths[::-1])
    assert again.decode(data, checkpoints, n).tolist() == ids.tolist()


def test_files_read_back_as_written(spark, documents, plain):
    rows = [(i * 7 % 501, f"Text {i}, again.\n" * (i % 9)) for i in range(501)] + [(900, None), (901, "é" * 200_000)]
    path = new_work_dir(spark, "tokens-test")
    write_corpus(documents(*rows), TOKENIZER_PATH, path, block_tokens=1000)
    got = read_corpus(spark, path).collect()
    assert len(got) == len(rows)
    start = 0
    for row, (doc_id, text) in zip(sorted(got, key=lambda r: r.doc_id), sorted(rows)):
        ids = plain(text) + [0]
        assert (row.doc_id, row.start) == (doc_id, start)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_corpus_of_all_documents(spark, sf, plain):
    got = {r.doc_id: r for r in token_corpus(spark, sf).collect()}
    docs = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text").collect()
    assert len(got) == len(docs)
    for doc_id, text in docs:
        ids = np.array(plain(text) + [0], "<u4")
        assert (got[doc_id].n_tokens, got[doc_id].ids_crc32) == (len(ids), zlib.crc32(ids.tobytes()))


def test_empty_corpus(spark, documents):
    path = new_work_dir(spark, "tokens-test")
    write_corpus(documents((1, "a")).limit(0), TOKENIZER_PATH, path)
    assert describe_corpus(read_corpus(spark, path)).count() == 0
