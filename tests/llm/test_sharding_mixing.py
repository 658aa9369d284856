from collections import Counter, defaultdict
from math import ceil, floor

import pytest

from eventflow.llm.mixing import mix_sources, pfair_slots, whole_parts
from eventflow.llm.sharding import place_largest_first, shard_documents


def test_largest_first_balances():
    placed = place_largest_first([(7, "a"), (5, "b"), (4, "c"), (4, "d"), (1, "e")], 2)
    assert placed == {"a": 0, "b": 1, "c": 1, "d": 0, "e": 1}


def test_shards_keep_equal_texts_together(spark, documents):
    rows = [(i, "same text " * 3 if i % 3 == 0 else f"text {i} " * (i % 17 + 1)) for i in range(2000)]
    rows += [(3000, None), (3001, ""), (3002, "ü" * 50_000)]
    got = shard_documents(documents(*rows), 8).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    texts = dict(rows)
    shard_of_text = defaultdict(set)
    slots, load = defaultdict(list), Counter()
    for r in got:
        assert r["size"] == len((texts[r.doc_id] or "").encode()) + 1
        shard_of_text[texts[r.doc_id] or ""].add(r.shard)
        slots[r.shard].append(r.slot)
        load[r.shard] += r["size"]
    assert all(len(s) == 1 for s in shard_of_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    rest = [n for shard, n in load.items() if n < 100_000]
    assert max(rest) - min(rest) < 0.5 * max(rest)


def test_shards_of_empty_table(documents):
    assert shard_documents(documents((1, "a")).limit(0)).count() == 0


@pytest.mark.parametrize("parts", [{0: 1}, {0: 3, 1: 5, 2: 8}, {i: i % 7 + 1 for i in range(40)}, {0: 100, 1: 1, 2: 1}])
def test_pfair_stays_within_one_block(parts):
    slots = sum(parts.values())
    placed = pfair_slots(parts)
    assert sorted(placed.values()) == list(range(slots))
    order = {slot: lane for (lane, _), slot in placed.items()}
    had = Counter()
    for slot in range(slots):
        had[order[slot]] += 1
        for lane, n in parts.items():
            assert floor((slot + 1) * n / slots) <= had[lane] <= ceil((slot + 1) * n / slots)


def test_exact_weights_hold_over_thousands_of_blocks():
    weights = {lane: (lane + 1) ** 0.5 for lane in range(300)}
    total = sum(weights.values())
    blocks = {lane: ceil(20_000 * w / total) for lane, w in weights.items()}
    placed = pfair_slots(blocks, weights)
    assert sorted(placed.values()) == list(range(sum(blocks.values())))
    had = Counter()
    for slot, (lane, _) in enumerate(sorted(placed, key=placed.get)[:19_000], 1):
        had[lane] += 1
        if slot % 50 == 0:
            assert all(abs(had[i] - slot * w / total) < 1 + 1e-5 for i, w in weights.items())


def test_many_small_sources_have_their_own_shares(spark, documents):
    rows = [(i, "x" * 99, f"s{i % 40}") for i in range(400)] + [(1000 + i, "x" * 99, "hot") for i in range(400)]
    got = mix_sources(documents(*rows), exponent=1.0, block_bytes=100, slots=8).orderBy("mix_position").collect()
    assert len(got) == 800
    had = Counter()
    for n, r in enumerate(got, 1):
        had[r.source] += 1
        assert abs(had["hot"] - n / 2) < 1 + 1e-5
        assert all(abs(had[f"s{i}"] - n / 80) < 1 + 1e-5 for i in range(40))


def test_whole_parts():
    assert whole_parts({0: 1.0, 1: 1.0, 2: 2.0}, 8) == {0: 2, 1: 2, 2: 4}
    assert sum(whole_parts({i: 1 / (i + 1) for i in range(9)}, 64).values()) == 64


def test_mix_holds_target_weights(spark, documents):
    sources = ["a"] * 600 + ["b"] * 200 + ["c"] * 190 + [None] * 10
    rows = [(i, "x" * 99, s) for i, s in enumerate(sources)]
    got = mix_sources(documents(*rows), exponent=1.0, block_bytes=100, slots=100).orderBy("mix_position").collect()
    assert sorted(r.doc_id for r in got) == list(range(1000))
    assert len({r.mix_position for r in got}) == 1000
    shares = {"a": 0.6, "b": 0.2, "c": 0.19, None: 0.01}
    had = Counter()
    for n, r in enumerate(got, 1):
        had[r.source] += 1
        assert all(abs(had[s] - n * w) < 1 + 1e-9 for s, w in shares.items())


def test_mix_goes_on_when_sources_run_out(spark, documents):
    rows = [(i, "x" * 99, "big" if i % 4 else "small") for i in range(800)]
    got = mix_sources(documents(*rows), exponent=0.0, block_bytes=100, slots=4).orderBy("mix_position").collect()
    assert len(got) == 800
    head = Counter(r.source for r in got[:400])
    assert head == {"big": 200, "small": 200}
    assert {r.source for r in got[400:]} == {"big"}


def test_mix_of_odd_tables(documents):
    assert mix_sources(documents((1, "a")).limit(0)).count() == 0
    rows = [(1, None, None), (2, "", "a"), (3, "x" * 500_000, "a"), (4, "y", "b")]
    assert sorted(r.doc_id for r in mix_sources(documents(*rows)).collect()) == [1, 2, 3, 4]
