"""Mining hard negatives with cover trees over norm-augmented vectors.

One more component brings all candidates to the same norm without changing
their inner products with an anchor. Over a ball of candidates these differ
from the centre's by at most the anchor's norm times the radius. Each block of
candidates gets a cover tree: a node's children lie farther apart than half its
radius, and every vector lies within that of its own child. Nodes whose bounds
lie outside what an anchor looks for are skipped, the others are opened best
first, and leaves are compared exactly. All anchors meet all blocks.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgermatch.llm.tasks import map_columns, written

BLOCK = 8_192  # candidates in one tree, on average
LEAF = 16
SLACK = 1e-6  # covers rounding in radii and norms
POSITIVES, NEGATIVES = 5, 3
WINDOW = (50, 95)  # percent of the positive's score that a negative's may be


def cover(points: np.ndarray, reach: float) -> list[np.ndarray]:
    """Positions of the points in groups that lie within reach of their first;
    the groups' first points lie farther apart than that."""
    squares = (points ** 2).sum(axis=1)
    centres, group = np.zeros(0, int), np.empty(len(points), int)
    for at in range(0, len(points), 512):
        rest = np.arange(at, min(at + 512, len(points)))
        if len(centres):
            away = squares[rest, None] + squares[centres] - 2 * points[rest] @ points[centres].T
            group[rest], near = away.argmin(axis=1), away.min(axis=1) <= reach ** 2
            rest = rest[~near]
        while len(rest):
            near = ((points[rest] - points[rest[0]]) ** 2).sum(axis=1) <= reach ** 2
            group[rest[near]], centres, rest = len(centres), np.append(centres, rest[0]), rest[~near]
    order = np.argsort(group, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(group[order])) + 1)


class CoverTree:
    """Nodes in the order of their levels, so that siblings are neighbours."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        squares = (vectors ** 2).sum(axis=1)
        points = np.column_stack([vectors, np.sqrt(squares.max(initial=0) - squares)])
        self.members = [np.arange(len(vectors))]
        self.children, self.radius = [], []
        for members in self.members:  # grows as nodes are split
            radius = math.sqrt(((points[members] - points[members[0]]) ** 2).sum(axis=1).max())
            parts = []
            if len(members) > LEAF and radius > SLACK:
                parts = [members[part] for part in cover(points[members], radius / 2)]
            self.radius.append(radius + SLACK if len(members) > 1 else 0.0)
            self.children.append((len(self.members), len(self.members) + len(parts)))
            self.members.extend(parts)
        self.radius = np.array(self.radius)
        self.single = np.array([len(m) == 1 for m in self.members])
        self.centre = np.array([m[0] for m in self.members])
        self.centres = vectors[self.centre]

    def best(self, anchor: np.ndarray, count: int, allowed: np.ndarray, ids: np.ndarray,
             low: float = -math.inf, high: float = math.inf) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the `count` best allowed vectors with scores from
        `low` to `high`; ties by the smaller id."""
        norm = math.sqrt(anchor @ anchor) + SLACK
        rows, scores = np.zeros(0, int), np.zeros(0)

        def offer(new: np.ndarray, found: np.ndarray) -> None:
            nonlocal rows, scores, low
            fits = allowed[new] & (found >= low) & (found <= high)
            if not fits.any():
                return
            rows, scores = np.append(rows, new[fits]), np.append(scores, found[fits])
            if len(rows) > count:
                top = scores >= np.partition(scores, -count)[-count]
                rows, scores = rows[top], scores[top]
            order = np.lexsort((ids[rows], -scores))[:count]
            rows, scores = rows[order], scores[order]
            if len(rows) == count:
                low = max(low, scores[-1])

        queue = [(-math.inf, 0)]
        while queue and -queue[0][0] >= low:
            node = heapq.heappop(queue)[1]
            first, end = self.children[node]
            if first == end:
                offer(self.members[node], self.vectors[self.members[node]] @ anchor)
                continue
            found = self.centres[first:end] @ anchor
            single, spread = self.single[first:end], norm * self.radius[first:end]
            offer(self.centre[first:end][single], found[single])
            inside = ~single & (found + spread >= low) & (found - spread <= high)
            for child in np.flatnonzero(inside).tolist():
                heapq.heappush(queue, (-found[child] - spread[child], first + child))
        return rows, scores


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows, shorter ones filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def search(candidates: DataFrame, anchors: DataFrame, blocks: int, width: int,
           look: Callable[..., Iterator[tuple]], schema: str) -> DataFrame:
    """`look(tree, ids, labels, anchor id, label, vector, targets)` for every
    anchor and block. Anchors pass one after another behind a block's
    candidates, so that only these are held."""
    sides = (candidates.withColumns({"block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), "asks": F.lit(0)})
             .unionByName(anchors.withColumns({"block": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1))),
                                               "asks": F.lit(1)}), allowMissingColumns=True))
    rows = sides.repartition("block").sortWithinPartitions("block", "asks")

    def run(batches: Iterator[list]) -> Iterator[list]:
        held, current, tree = [], None, None
        for columns in batches:
            block, asks = (c.to_numpy() for c in columns[:2])
            edges = np.flatnonzero((np.diff(block) != 0) | (np.diff(asks) != 0)) + 1
            for a, b in zip([0, *edges], [*edges, len(block)]):
                ids, labels, vectors, targets = (c.slice(a, b - a) for c in columns[2:])
                part = ids.to_numpy(), labels.to_numpy(), matrix(vectors, width)
                if a == b or block[a] != current:
                    held, current, tree = [], block[a] if a < b else None, None
                if a < b and not asks[a]:
                    held.append(part)
                elif held:
                    if tree is None:
                        known, kinds, points = map(np.concatenate, zip(*held))
                        tree = CoverTree(points)
                    found = [row for anchor in zip(*part, targets.to_pylist())
                             for row in look(tree, known, kinds, *anchor)]
                    if found:
                        yield [np.array(values) for values in zip(*found)]

    return map_columns(rows.select("block", "asks", "vec_id", "label", "vector", "targets"), run, schema)


def mine(vectors: DataFrame, anchor: Column, scale: int = 256, positives: int = POSITIVES,
         negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW, block: int = BLOCK) -> DataFrame:
    """Hard negatives of the rows of `vectors` (vec_id, label, embedding) for
    which `anchor` holds: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.

    Components are multiplied by `scale` and rounded down, so scores (inner
    products) are whole numbers, exact up to 2^53. An anchor's positives are
    the best other rows of its label; for each, the best rows of other labels
    whose score lies in the window, in percent of the positive's. Ties go to
    the smaller vec_id.

    Rows take no part if their vec_id, label or vector is null or a component
    is null or not finite. Of several rows with one vec_id the least counts.
    Missing components of shorter vectors are zero.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = vectors.select("vec_id", "label", "embedding", anchor.alias("is_anchor")).filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = (rows.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"), "is_anchor"))
                                       .alias("row")).select("vec_id", "row.*"))
    targets = F.lit(None).cast("array<struct<id: long, score: long>>").alias("targets")
    rows = written(rows.select("vec_id", "label", "vector", "is_anchor", targets), "candidates")
    size = rows.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width")).first()
    blocks, width = max(1, -(-size["rows"] // block)), size["width"] or 0
    candidates, anchors = rows.drop("is_anchor"), rows.filter("is_anchor").drop("is_anchor")

    def alike(tree, ids, labels, own, label, vector, _) -> Iterator[tuple]:
        found, scores = tree.best(vector, positives, (labels == label) & (ids != own), ids)
        yield from ((own, i, int(s)) for i, s in zip(ids[found], scores))

    def unlike(tree, ids, labels, own, label, vector, targets) -> Iterator[tuple]:
        for target in targets:
            low, high = (target["score"] * percent / 100 for percent in window)
            found, scores = tree.best(vector, negatives, labels != label, ids, low, high)
            yield from ((own, target["id"], i, target["score"], int(s)) for i, s in zip(ids[found], scores))

    def first(found: DataFrame, keys: list[str], other: str, score: str, count: int) -> DataFrame:
        best = Window.partitionBy(*keys).orderBy(F.desc(score), other)
        return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)

    found = search(candidates, anchors, blocks, width, alike, "anchor_id long, id long, score long")
    wanted = (first(found, ["anchor_id"], "id", "score", positives).groupBy("anchor_id")
              .agg(F.collect_list(F.struct("id", "score")).alias("targets")))
    asking = anchors.drop("targets").join(wanted, anchors["vec_id"] == wanted["anchor_id"]).drop("anchor_id")
    found = search(candidates, asking, blocks, width, unlike, (
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"))
    return first(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
