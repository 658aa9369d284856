import re
from collections import Counter, defaultdict
from random import Random

import xxhash

from eventflow.llm.decontamination import contamination_report, find_benchmark_passages
from eventflow.llm.host_rules import beta_prior, judge_documents
from eventflow.llm.simhash import fingerprint, near_duplicates, one_of_each, similar_fingerprints
from eventflow.operators.components import components

ODD = [(1, None, None), (2, "", "a"), (3, " \n\t ", "a"), (4, "ß É\xa0ü one", "b"), (5, "same words " * 30_000, "b"),
       (6, "same words " * 30_000, "b"), (7, "line\nline\n \nline", "c")]


def plain_fingerprint(text, k=3):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark, documents):
    random = Random(5)
    words = [f"w{i}" for i in range(40)]
    rows = []
    for i in range(120):
        text = random.choices(words, k=600)
        rows.append((len(rows), " ".join(text)))
        for _ in range(random.choice([0, 0, 1, 3])):
            text[random.randrange(600)] = "Changed"
            rows.append((len(rows), " ".join(text)))
    rows += [(i + 10_000, t) for i, t, *_ in ODD]
    prints = {i: plain_fingerprint(t) for i, t in rows}
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= 2:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(documents(*rows)).collect()}
    assert got == {i: (f"{prints[i]:016x}", root(i)) for i in prints}
    assert len({c for _, c in got.values()}) < len(rows) - 20
    kept = {r.doc_id for r in one_of_each(documents(*rows)).collect()}
    assert kept == {root(i) for i in prints}


def test_variants_link_fingerprints_two_bits_apart(spark):
    random = Random(3)
    values = {random.getrandbits(64) - 2**63 for _ in range(50)}
    values |= {v ^ (1 << a) ^ (1 << b) for v in list(values)[:20] for a, b in [(0, 61), (5, 5), (7, 8)]}
    links = similar_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"), 2).collect()
    linked = defaultdict(set)
    for a, b in links:
        assert (a ^ b).bit_count() <= 2 or ((a ^ b) & (2**64 - 1)).bit_count() <= 2
        linked[a].add(b), linked[b].add(a)
    for v in values:
        near = {w for w in values if w != v and ((v ^ w) & (2**64 - 1)).bit_count() <= 2}
        assert bool(near) == bool(linked[v])


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    star = [(100, i) for i in range(101, 160)] + [(159, 90)]
    links = spark.createDataFrame([(b, a) if a % 3 else (a, b) for a, b in chain + star], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 90 for i in [90, *range(100, 160)]}
    assert components(links.limit(0)).count() == 0


def plain_hits(text, items, window=10):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "")
    words = re.findall(pattern, lower(text))
    hit, found = set(), set()
    for item, item_text in items:
        w = re.findall(pattern, lower(item_text))
        for key in [w[i:i + window] for i in range(len(w) - window + 1)] or ([w] if w else []):
            for at in range(len(words) - len(key) + 1):
                if words[at:at + len(key)] == key:
                    hit.update(range(at, at + len(key)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_benchmark_passages_match_plain_search(spark, documents):
    random = Random(2)
    words = ["é1", "Two", "three", "ß", "x"]
    items = [(i, " ".join(random.choices(words, k=random.choice([1, 3, 9, 10, 11, 14])))) for i in range(15)]
    items += [(99, None), (98, " .. "), (97, "one of its own"), (97, "another text of the item")]
    rows = [(i, "!! ".join(random.choices(words, k=200))) for i in range(20)] + [(50, "It's ONE, of its own; x")]
    rows += [(i + 100, t) for i, t, *_ in ODD]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (10_000_000, 60):
        got = {r.doc_id: r for r in find_benchmark_passages(documents(*rows), benchmark, block_bytes=block_bytes).collect()}
        assert len(got) == len(rows)
        for i, text in rows:
            n_words, n_hit, found = plain_hits(text, items)
            assert (got[i].n_words, len(got[i].spans), sorted(got[i]["items"])) == (n_words, n_hit, found)
    spans = [rows[20][1][s.start:s.end] for s in got[50].spans]
    assert spans[:4] == ["ONE", "of", "its", "own"]
    report = contamination_report(documents(*rows), benchmark.limit(0)).collect()
    assert not any(r.contaminated for r in report)


def test_document_statistics(documents):
    got = {r.doc_id: r for r in judge_documents(documents(*ODD)).collect()}
    assert len(got) == len(ODD)
    for i, text, *_ in ODD:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[j:j + 8]) for j in range(len(words) - 7)]
        times = Counter(windows)
        repeated = {j + k for j, w in enumerate(windows) if times[w] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))
        assert got[i].base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_bad_hosts_lose_all_documents_and_small_hosts_are_forgiven(documents):
    clean = " ".join(f"word{i}" for i in range(40))
    rows = [(i, "too short", "bad") for i in range(95)] + [(i, clean, "bad") for i in range(95, 100)]
    rows += [(1000 * h + i, clean if i else "too short", f"good{h}") for h in range(1, 9) for i in range(50)]
    rows += [(99_000, "too short", "tiny")]
    got = {r.doc_id: r for r in judge_documents(documents(*rows)).collect()}
    assert not any(got[i].kept for i in range(100))
    assert all(got[1000 * h + i].kept for h in range(1, 9) for i in range(1, 50))
    assert not got[99_000].host_failed


def test_documents_full_of_symbols_or_repeated_lines_are_rejected(documents):
    clean = " ".join(f"word{i}" for i in range(40))
    symbols, few_symbols = clean.replace("word", "$$"), clean + " " + "$" * 20
    lines = clean + "\nmore" * 10
    rows = [(1000 * h + i, clean, f"good{h}") for h in range(1, 9) for i in range(50)]
    rows += [(1, symbols, "good1"), (2, lines, "good2"), (3, few_symbols, "good3")]
    rows += [(10_000 + i, symbols if i < 35 else few_symbols if i < 40 else clean, "poor") for i in range(50)]
    got = {r.doc_id: r for r in judge_documents(documents(*rows)).collect()}
    assert (got[1].symbols_failed, got[1].kept) == (True, False)
    assert (got[2].lines_failed, got[2].kept) == (True, False)
    assert got[3].kept
    assert [i for i in range(50) if got[10_000 + i].kept] == list(range(40, 50))  # stricter where most documents fail
    assert all(got[1000 * h + i].kept for h in range(1, 9) for i in range(50))


def test_prior_is_strong_where_hosts_agree():
    alpha, beta = beta_prior(1000, 100_000, 10, 100, 10.0)
    assert alpha + beta > 1000
    assert beta_prior(0, 0, 0, 0, 0.0) == (1.0, 1.0)


def test_empty_tables(spark, documents):
    empty = documents((1, "a")).limit(0)
    benchmark = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert near_duplicates(empty).count() == 0
    assert judge_documents(empty).count() == 0
    assert contamination_report(empty, benchmark).count() == 0


def test_a_document_without_id_links_others(documents):
    """Changes single words of a made-up text until three versions form a chain whose ends are not linked directly."""
    random = Random(8)
    chain = [random.choices([f"w{i}" for i in range(60)], k=900)]
    while len(chain) < 3:
        changed = list(chain[-1])
        changed[random.randrange(900)] = f"x{random.randrange(10 ** 6)}"
        apart = [(fingerprint(" ".join(changed).encode(), 3) ^ fingerprint(" ".join(c).encode(), 3)).bit_count() for c in chain]
        if 0 < apart[-1] <= 2 and (len(chain) == 1 or apart[0] > 2):
            chain.append(changed)
    first, middle, last = map(" ".join, chain)
    rows = near_duplicates(documents((7, first), (None, middle), (5, last), (None, "alone without an id"))).collect()
    assert Counter((r.doc_id, r.component_id) for r in rows) == Counter([(7, 5), (5, 5), (None, 5), (None, None)])


def test_benchmark_size_does_not_change_the_rows(spark, documents):
    docs = documents((1, "a b c"), (1, "x y"), (None, "a b c"), (None, None), (None, "a b c"))
    benchmark = spark.createDataFrame([("p", "a b"), ("q", "b c"), ("r", "y")], "item_id string, text string")
    small, large = (Counter((r.doc_id, r.n_words, tuple(r["items"]), len(r.spans)) for r in find_benchmark_passages(
        docs, benchmark, block_bytes=size).collect()) for size in (10_000, 2))
    assert small == large == Counter([(1, 3, ("p", "q"), 3), (1, 2, ("r",), 1), (None, 0, (), 0)] + 2 * [(None, 3, ("p", "q"), 3)])
