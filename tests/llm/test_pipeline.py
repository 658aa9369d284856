import pytest

from corpus_pipeline import STAGES, run

PROSE = " ".join(f"word{i}" for i in range(60))


@pytest.fixture
def folder(spark, documents, tmp_path):
    rows = [(i, f"{PROSE} {' '.join(f'own{i}x{j}' for j in range(200))}", f"s{i % 3}") for i in range(30)]
    leak = "these ten words stand in a test question of ours exactly"
    rows += [(100, None), (101, "short"), (102, rows[5][1]), (103, rows[7][1] + " " + leak)]
    docs = documents(*rows).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_decisions_take_effect(spark, folder):
    got = {r.doc_id: r for r in run(spark, folder).collect()}
    assert set(got) in (set(range(30)), set(range(30)) - {7})
    by_start = sorted(got.values(), key=lambda r: r.start)
    assert [r.start for r in by_start] == [sum(x.n_tokens for x in by_start[:i]) for i in range(len(by_start))]


def test_each_stage_takes_plain_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        result = stage(spark, docs, folder)
        assert "doc_id" in result.columns and result.count() > 0, name
        assert name == "token files" or result.columns[:5] == docs.columns
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_stages_keep_rows_without_id_and_do_not_multiply_repeats(spark, folder, documents):
    def own(name):
        return " ".join(f"{name}x{j}" for j in range(60))

    rows = [(1, own("a")), (1, own("a")), (2, own("b")), (2, own("c")), (None, own("d")), (None, own("e")), (None, own("e")),
            (3, own("f"))]
    docs = documents(*rows)
    every = sorted((str(i), text) for i, text in rows)
    for name, stage in STAGES[:-1]:
        got = sorted((str(r.doc_id), r.text) for r in stage(spark, docs, folder).collect())
        assert got == (sorted(set(every)) if name == "near duplicates" else every), name
    written = STAGES[-1][1](spark, docs, folder).collect()
    assert sorted(str(r.doc_id) for r in written) == [i for i, _ in every]
