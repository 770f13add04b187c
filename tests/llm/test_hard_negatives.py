"""Hard negatives against a full comparison, on made-up vectors."""

import math

import numpy as np
from pyspark.sql import functions as F

from ledgermatch.llm.hard_negatives import CoverTree, cover, mine

SCHEMA = "vec_id long, label int, embedding array<float>, score long, targets string"


def compare_all(rows, is_anchor):
    """Every anchor with every row, in plain Python."""
    sound = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows
             if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for a, (label, v) in sound.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, kind) for i, (kind, w) in sound.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            hard = [(n, i) for n, i, kind in scored if kind != label and 50 * -p <= 100 * -n <= 95 * -p][:3]
            found += [(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(hard, 1)]
    return sorted(found)


def test_hard_negatives(spark):
    rng = np.random.default_rng(5)
    near = rng.normal(size=6)
    vectors = [*rng.normal(size=(250, 6)), *(near + 0.01 * rng.normal(size=(120, 6))), *[near] * 40, *[np.zeros(6)] * 3]
    rows = [(i * 3, int(rng.integers(4)), [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    rows += [(9001, None, rows[0][2]), (9005, 1, None), (9010, 1, [1.0, None]), (None, 1, rows[1][2]),
             (9015, 1, [math.nan] + [0.0] * 5), (9020, 2, [math.inf] + [0.0] * 5), (9025, 2, [1.5, -0.5]), (9030, 3, [])]
    table = spark.createDataFrame([(*r, 1, "own") for r in [*rows, rows[0], rows[5]]], SCHEMA)
    want = compare_all(rows, lambda i: i % 5 == 0)
    for block in (64, 10_000):
        assert sorted(map(tuple, mine(table, F.col("vec_id") % 5 == 0, block=block).collect())) == want
    assert len(want) > 500
    assert mine(table.limit(0), F.lit(True)).count() == 0


def test_cover_keeps_centres_apart():
    points = np.random.default_rng(6).normal(size=(1500, 3))
    groups = cover(points, 1.0)
    assert sorted(np.concatenate(groups)) == list(range(1500))
    assert max(np.linalg.norm(points[g] - points[g[0]], axis=1).max() for g in groups) <= 1
    centres = points[[g[0] for g in groups]]
    apart = np.linalg.norm(centres[:, None] - centres, axis=2) + 9 * np.eye(len(centres))
    assert apart.min() > 1


def test_nodes_outside_the_window_are_skipped():
    rng = np.random.default_rng(7)
    vectors = np.concatenate([c + 0.1 * rng.normal(size=(500, 8)) for c in 20 * np.eye(8)])
    tree, looked = CoverTree(vectors), []
    tree.vectors = type("Seen", (), {"__getitem__": lambda _, rows: looked.extend(rows) or vectors[rows]})()
    rows, scores = tree.best(vectors[0], 3, np.ones(4000, bool), np.arange(4000))
    assert set(rows) == set(np.argsort(-(vectors @ vectors[0]))[:3]) and len(looked) <= 500
