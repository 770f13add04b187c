"""Exact, near and partial duplicates against brute force on made-up texts."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgermatch.llm import exact_dedup, near_duplicates, repeated_passages, sketches
from ledgermatch.llm.near_duplicates import codewords_near, fingerprint, forest, keys


def from_files(spark, df, scratch):
    df.write.parquet(f"{scratch}/docs")
    return exact_dedup.located(spark.read.parquet(f"{scratch}/docs"))


def lowered(text):
    return (text or "").encode().lower()


def expected_groups(rows):
    groups = {}
    for row in rows:
        groups.setdefault(lowered(row["text"]), []).append(row["doc_id"])
    return groups


def test_exact_duplicates(spark, docs, odd_docs, scratch):
    placed = from_files(spark, odd_docs.unionByName(docs([(50, "A É"), (51, "a É"), (52, "a é"), (53, "")])), scratch)
    groups = expected_groups(placed.collect())
    # Told apart by length alone, most texts clash and must be compared in full.
    for digest in (exact_dedup.text_digest, lambda text: F.length(text).cast("string")):
        found = exact_dedup.deduplicate(placed, digest=digest).join(placed.select("locator", "text"), "locator").collect()
        assert len(found) == placed.count()
        for row in found:
            ids = groups[lowered(row["text"])]
            assert row["group_size"] == len(ids)
            assert row["keep_id"] == max((i for i in ids if i is not None), default=None)
        assert sum(row["kept"] for row in found) == len(groups)


def test_exact_state_lasts(spark, docs, scratch):
    first = from_files(spark, docs([(1, "one"), (2, "two")]), f"{scratch}/a")
    second = from_files(spark, docs([(3, "ONE"), (4, "four")]), f"{scratch}/b")
    exact_dedup.deduplicate(first, f"{scratch}/work").collect()
    found = exact_dedup.deduplicate(second, f"{scratch}/work").collect()
    assert {r["doc_id"]: r["group_size"] for r in found} == {3: 2, 4: 1}


def test_texts_of_earlier_runs_are_compared_in_full(spark, docs, scratch):
    length = lambda text: F.length(text).cast("string")  # most texts of this test clash
    runs = [[(1, "one"), (9, "two"), (2, "three")], [(3, "ONE"), (4, "six"), (5, "four")], [(6, "Two"), (7, "one")]]
    found = [exact_dedup.deduplicate(from_files(spark, docs(rows), f"{scratch}/a folder {i}"), f"{scratch}/work", length)
             .select("doc_id", "keep_id", "group_size", "kept").collect() for i, rows in enumerate(runs)]
    assert [sorted(tuple(r) for r in rows) for rows in found] == [
        [(1, 1, 1, True), (2, 2, 1, True), (9, 9, 1, True)],
        [(3, 3, 2, True), (4, 4, 1, True), (5, 5, 1, True)],
        [(6, 9, 2, False), (7, 7, 3, True)]]


def test_exact_empty(spark, docs, scratch):
    assert exact_dedup.deduplicate(from_files(spark, docs([]), scratch)).count() == 0


def test_codewords_meet_within_two_bits():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 23, 3000).astype(np.uint32)
    flips = (np.uint32(1) << rng.integers(0, 23, 3000).astype(np.uint32)) | (np.uint32(1) << rng.integers(0, 23, 3000).astype(np.uint32))
    (a, n), (b, m) = codewords_near(values), codewords_near(values ^ flips)
    assert set(n) == {1, 6}
    assert all(set(x[:i]) & set(y[:j]) for x, i, y, j in zip(a, n, b, m))


def test_fingerprints_within_four_bits_share_a_key():
    rng = np.random.default_rng(2)
    values = rng.integers(0, 1 << 64, 1000, dtype=np.uint64)
    near = values.copy()
    for _ in range(4):
        near ^= np.uint64(1) << rng.integers(0, 64, 1000).astype(np.uint64)
    for a, b in zip(values, near):
        assert set(keys(np.array([a]))[0].tolist()) & set(keys(np.array([b]))[0].tolist())


def test_forest_connects_all():
    chain = np.array([0, 0b1111, 0b11111111, (1 << 64) - 1], np.uint64)
    assert len(forest(chain)) == 2 and forest(chain[:1]) == []


@pytest.mark.parametrize("hubs", [0, 3, near_duplicates.HUBS])
def test_near_duplicates(docs, odd_docs, monkeypatch, hubs):
    monkeypatch.setattr(near_duplicates, "HUBS", hubs)
    random.seed(3)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for doc_id in range(200, 400, 4):
        text = random.choices(words, k=random.choice([3, 40, 400]))
        for i in range(4):
            rows.append((doc_id + i, " ".join(text)))
            text = [*text[:-1], random.choice(words)]
    table = docs(rows).unionByName(odd_docs)
    found = near_duplicates.near_duplicates(table).collect()
    assert len(found) == table.count()
    prints = {(r["doc_id"], r["fingerprint"] & (1 << 64) - 1): r["component_id"] for r in found}
    nodes = list(prints)
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[i + 1:]:
            if (a[1] ^ b[1]).bit_count() <= 4:
                root[top(a)] = top(b)
    for n in nodes:
        assert prints[n] == min((m[0] for m in nodes if top(m) == top(n) and m[0] is not None), default=None)
    assert near_duplicates.near_duplicates(docs([])).count() == 0


def test_fingerprint_bits():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c d", b"b c d e")]
    assert fingerprint("A b\tC  d e") == hashes[0] & hashes[1]
    assert fingerprint("a b") == xxhash.xxh64_intdigest(b"a b", 42)
    assert fingerprint(None) == fingerprint(" \n") == 0


def cut_by_hand(rows):
    """Words left of each document, by looking up every phrase of 50 words."""
    phrases = lambda w: [tuple(w[i:i + 50]) for i in range(len(w) - 49)]
    words = {i: (t or "").encode().split() for i, t in rows}
    first = {}
    for i in sorted(words):
        for phrase in phrases(words[i]):
            first.setdefault(phrase, i)
    left = {}
    for i, w in words.items():
        gone = {k for at, p in enumerate(phrases(w)) if first[p] < i for k in range(at, at + 50)}
        left[i] = [x for k, x in enumerate(w) if k not in gone]
    return left


def test_repeated_passages(docs, odd_docs):
    random.seed(4)
    draw = lambda n: [f"v{random.randrange(5000)}" for _ in range(n)]
    shared = [draw(n) for n in (49, 50, 51, 120, 300)]
    rows = []
    for i in range(60):
        text = []
        for _ in range(random.randrange(5)):
            passage = random.choice(shared)
            start = random.randrange(0, 30)
            text += draw(random.choice([0, 1, 30])) + passage[start * (len(passage) > 100):]
        rows.append((1000 + i, "\n".join(text)))
    rows += [(2000, rows[5][1]), (2001, rows[5][1])]
    table = docs(rows).unionByName(odd_docs)
    left = cut_by_hand([(r["doc_id"], r["text"]) for r in table.filter("doc_id is not null").collect()])
    found = repeated_passages.remove_repeats(table).collect()
    assert len(found) == table.count()
    for row in found:
        if row["doc_id"] is not None:
            assert row["text"].encode().split() == left[row["doc_id"]], row["doc_id"]
            assert row["n_words"] - row["n_removed"] == len(left[row["doc_id"]])
        assert row["phrases"] == row["copy"] == "own"
    assert repeated_passages.remove_repeats(docs([])).count() == 0

    words = {r["doc_id"]: (r["text"] or "").encode().split() for r in table.collect()}
    factors = repeated_passages.parse(table).collect()
    for f in factors:
        length = f["end"] - f["start"]
        assert f["source"] < f["doc_id"] and length >= 50
        assert words[f["doc_id"]][f["start"]:f["end"]] == words[f["source"]][f["source_start"]:][:length]


def test_factors_are_as_long_as_their_source_allows(docs):
    words = [f"v{i}" for i in range(400)]
    rows = [(1, words[:200]), (2, words[120:400]), (3, ["new", *words[:300], "end", *words[330:390]])]
    found = repeated_passages.parse(docs([(i, " ".join(w)) for i, w in rows])).collect()
    # Between the first two factors, phrases that only document 2 has begin at word 151.
    assert sorted(tuple(f) for f in found) == [
        (2, 0, 80, 1, 120), (3, 1, 201, 1, 0), (3, 152, 301, 2, 31), (3, 302, 362, 2, 210)]


def test_sketches_tell_containment(docs, odd_docs):
    random.seed(5)
    long = " ".join(f"u{random.randrange(10**6)}" for _ in range(20_000))
    part, other = long[5000:12000], " ".join(f"t{random.randrange(10**6)}" for _ in range(1000))
    table = docs([(1, long), (2, part), (3, other), (4, part), (5, None)])
    prints = table.select("doc_id", sketches.fingerprint(F.col("text")).alias("f"))
    pairs = prints.alias("a").join(prints.alias("b"), F.col("a.doc_id") < F.col("b.doc_id"))
    like = {(r[0], r[1]): r[2] for r in pairs.select(
        "a.doc_id", "b.doc_id", sketches.likeness(F.col("a.f"), F.col("b.f"))).collect()}
    assert like[1, 2] > 0.95 and like[2, 4] == 1 and like[1, 3] < 0.05 and like[1, 5] == 0
    assert odd_docs.select(sketches.fingerprint(F.col("text")).alias("f")).filter("f is null").count() == 0


def test_short_texts_are_found_in_long_ones(spark):
    rng = random.Random(7)
    long = " ".join(f"u{rng.randrange(10**6)}" for _ in range(5_000))
    other = " ".join(f"t{rng.randrange(10**6)}" for _ in range(100))

    def likeness(pairs):
        prints = [sketches.fingerprint(F.col(c)) for c in ("one", "other")]
        table = spark.createDataFrame(pairs, "one string, other string")
        return [r[0] for r in table.select(sketches.likeness(*prints)).collect()]

    parts = [long[at:at + n] for n in (100, 200, 300, 511, 512, 700) for at in range(0, 30_000, 3_000)]
    assert set(likeness([(p, long) for p in parts] + [(long, p) for p in parts])) == {1.0}
    assert set(likeness([(other[at:at + 100], long) for at in range(0, 700, 100)])) == {0.0}
    half, whole = likeness([(long[:200], long[100:300]), (long[:25], long[:20])])
    assert 0.1 < half < 0.9 and whole == 1
    # Of twenty bytes, a long text may hold no hash: then nothing is known.
    assert set(likeness([(long[at:at + 20], long) for at in range(0, 30_000, 300)])) == {1.0, None}


def test_repetitive_texts_have_sketches():
    rng = random.Random(6)
    for distinct in range(1, 40):
        line = "".join(chr(rng.randrange(97, 123)) for _ in range(distinct))
        assert len(sketches.sketch(line * (2_000 // distinct))) == min(distinct, sketches.LEAST)


def test_a_large_group_of_fingerprints_needs_few_links(spark):
    rng = np.random.default_rng(5)
    group = {0}
    while len(group) < 600:  # each within two bits of zero, so all are connected
        group.add(int(np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 63, 2).astype(np.uint64))))
    rows = spark.createDataFrame([(v,) for v in group], "fingerprint long").repartition(4)
    links = near_duplicates._links(rows)
    assert len(group) - 1 <= links.count() < 2 * len(group)
    roots = near_duplicates.connected(links).collect()
    assert {r["node"] for r in roots} == group and {r["root"] for r in roots} == {0}


def test_long_paths_are_connected_in_few_rounds(spark, monkeypatch):
    tables, written = [], near_duplicates.written
    monkeypatch.setattr(near_duplicates, "written", lambda df, name: tables.append(written(df, name)) or tables[-1])
    monkeypatch.setattr(near_duplicates, "DEALT", 50)
    nodes = random.Random(7).sample(range(-10 ** 6, 10 ** 6), 600)
    paths = [nodes[:400], nodes[400:599], nodes[599:] + [10 ** 6]]
    links = [(a, b) for path in paths for a, b in zip(path, path[1:])]
    found = near_duplicates.connected(spark.createDataFrame(links, "a long, b long").repartition(8)).collect()
    assert sorted(map(tuple, found)) == sorted((node, min(path)) for path in paths for node in path)
    assert sum(table.count() for table in tables) < 10 * len(links)


def test_links_held_in_parts_stay_connected(monkeypatch):
    monkeypatch.setattr(near_duplicates, "HELD", 3)
    links = [(5, 1, False), (6, 2, False), (7, 3, False), (7, 4, False), (7, 5, True), (8, 1, False), (9, 1, True)]
    assert sorted(near_duplicates.shorten(iter(links))) == [
        (4, 3, True), (5, 1, False), (5, 3, True), (6, 2, False), (7, 3, True), (8, 1, False), (9, 1, True)]


def test_few_fingerprints_are_hubs(spark, monkeypatch):
    chosen = []

    class Counted(near_duplicates.Hubs):
        def __init__(self, values):
            chosen.append(len(values))
            super().__init__(values)

    monkeypatch.setattr(near_duplicates, "Hubs", Counted)
    near_duplicates._links(spark.range(1000).selectExpr("id * 1000003 as fingerprint"))
    assert 0 < chosen[0] < 250


def test_pairs_that_hubs_do_not_connect_stay():
    near, far = 0b1, 0xFFFF << 20
    hubs = near_duplicates.Hubs(np.array([0, near, far], np.uint64))
    pairs = np.array([[0b11, 0b101], [0b11, far | 1], [0b11, 0xFF << 50]], np.uint64)
    assert hubs.apart(pairs).tolist() == [False, True, True]
