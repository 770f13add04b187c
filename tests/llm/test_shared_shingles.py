"""Groups of overlapping texts against a comparison of all sets, on made-up texts."""

import random

import numpy as np
import pytest

from ledgermatch.llm import shared_shingles
from ledgermatch.llm.shared_shingles import COORDINATES, least_matches, link_overlaps, shingles, signature


def word_pairs(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 2]) for i in range(len(words) - 1)} or {tuple(words)} - {()}


def compare_all(rows):
    """(doc_id, size, group) of every row, by comparing all pairs of rows."""
    sets = [word_pairs(text) for _, text in rows]
    top = list(range(len(rows)))

    def root(i):
        while top[i] != i:
            i = top[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= 80 * len(one | sets[j]):
                top[root(i)] = root(j)
    groups = {}
    for i, (doc_id, _) in enumerate(rows):
        groups.setdefault(root(i), []).append(doc_id)
    return [(doc_id, len(s), min((x for x in groups[root(i)] if x is not None), default=None))
            for i, ((doc_id, _), s) in enumerate(zip(rows, sets))]


@pytest.mark.parametrize("piece, gathered", [(5, 500), (shared_shingles.PIECE, shared_shingles.GATHERED)])
def test_overlapping_texts(docs, odd_docs, monkeypatch, piece, gathered):
    monkeypatch.setattr(shared_shingles, "PIECE", piece)
    monkeypatch.setattr(shared_shingles, "GATHERED", gathered)
    random.seed(8)
    words, rows = [f"w{i}" for i in range(400)], []
    for doc_id in range(200, 800, 12):  # chains of edits, whose ends overlap less than links ask for
        text = random.choices(words, k=random.choice([2, 12, 60, 300]))
        for i in range(12):
            rows.append((doc_id + i, " ".join(["very", "common"] * (doc_id % 5 == 0) + text)))
            text = list(text)
            for _ in range(random.choice([0, 1, len(text) // 25])):
                text[random.randrange(len(text))] = random.choice(words)
    rows += [(900, "One two"), (901, "one\ttwo "), (902, "one"), (903, "ONE")]
    table = docs(rows).unionByName(odd_docs)
    found = link_overlaps(table).collect()
    want = compare_all([(r["doc_id"], r["text"]) for r in table.select("doc_id", "text").collect()])
    key = lambda row: [(x is not None, x or 0) for x in row]
    assert sorted([tuple(r)[:3] for r in found], key=key) == sorted(want, key=key)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)
    assert link_overlaps(docs([])).count() == 0


def test_signatures_estimate_overlap():
    random.seed(9)
    agreed = []
    for _ in range(200):
        text = [f"w{random.randrange(10 ** 6)}" for _ in range(400)]
        one, other = (signature(shingles(" ".join(part))) for part in (text[:360], text[40:]))
        agreed.append((one == other).mean())
    assert abs(np.mean(agreed) - 0.8) < 0.02 and abs(np.std(agreed) - (0.16 / COORDINATES) ** 0.5) < 0.02
    assert least_matches(80) == 16 and least_matches(100) == COORDINATES
