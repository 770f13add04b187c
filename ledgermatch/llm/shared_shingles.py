"""Near-duplicates by an inverted join of MinHash signatures.

Texts whose word shingles overlap by a share s agree in about that share of
their signatures' coordinates. Every distinct set of shingles is posted under
its coordinate-value pairs, the rarest first: sets that agree often enough must
meet under one of a prefix of these, so the common ones are skipped. Where sets
meet, their equal coordinates are counted, and pairs with enough of them are
confirmed on the texts' full sets.

A large group of near-copies would make pairs of everybody with everybody. So
some pairs under each key are confirmed first, a few for each set. What they
connect is one group. Groups that still have matches between them are brought
together, each text once, and compared until they are linked or told apart.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.near_duplicates import connected
from ledgermatch.llm.tasks import map_columns, map_rows, share, written
from ledgermatch.llm.words import BASE, MIX, mix, rolling, word_hashes

SHINGLE, PERCENT = 2, 80
COORDINATES = 32
MISSED = 5e-5  # chance that a pair right at the threshold agrees in too few coordinates
LEVELS = 1 << 16  # counters of how common coordinate-value pairs are
PIECE = 4_096  # sets under one coordinate-value pair that meet in one step
FAN = 8  # sets that are compared with the same one under a key at first
FINE = 128  # coordinates that tell which texts of a cluster are worth comparing
BITS = 1 << 23  # that tell apart texts that are needed again
GATHERED = 4_000_000  # shingles of a cluster that meet in one step
POSTED = "key long, set binary, size long, marks binary"

SALTS = mix(np.arange(1, FINE + 1, dtype=np.uint64) * BASE)


def shingles(text: str | None, width: int = SHINGLE) -> np.ndarray:
    """Hashes of the text's distinct word shingles, in order. A-Z are
    lower-cased; a shorter text is one shingle, one without words has none."""
    words = word_hashes((text or "").encode().lower())
    return np.unique(rolling(words, min(width, max(len(words), 1))))


def signature(hashes: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """For each coordinate, a hash of the shingle that comes first in its order."""
    least, salts = np.full(coordinates, 2 ** 64 - 1, np.uint64), SALTS[:coordinates]
    for at in range(0, len(hashes), 1 << 13):
        part = (hashes[at:at + (1 << 13)] ^ salts[:, None]) * MIX
        least = np.minimum(least, (part ^ part >> np.uint64(32)).min(axis=1))
    return mix(least ^ salts)


def least_matches(percent: int, coordinates: int = COORDINATES) -> int:
    """Coordinates in which sets that overlap by `percent` agree, but for MISSED."""
    alike, total = percent / 100, 0.0
    for matches in range(coordinates + 1):
        total += math.comb(coordinates, matches) * alike ** matches * (1 - alike) ** (coordinates - matches)
        if total > MISSED:
            return max(matches, 1)
    return coordinates


def overlap(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * both >= percent * (len(one) + len(other) - both)


def fixed(column: pa.Array, width: int) -> np.ndarray:
    """Binary values of `width` bytes as rows of bytes."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def binary(rows: np.ndarray) -> pa.Array:
    """Rows of bytes as binary values."""
    rows = np.ascontiguousarray(rows)
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows)])


def whole_keys(batches: Iterator[list], most: float = math.inf) -> Iterator[tuple[pa.Table, bool]]:
    """Rows, sorted by their first column, in tables that hold all rows of each
    key. A key with over `most` rows comes in parts, marked by False."""
    held, parted = None, None
    for columns in batches:
        table = pa.table(columns, names=list(map(str, range(len(columns)))))
        if parted is not None:
            end = int(np.searchsorted(table["0"].to_numpy(), parted, "right"))
            yield table.slice(0, end), False
            table = table.slice(end)
        if not len(table):
            continue
        table = table if held is None else pa.concat_tables([held, table])
        key = table["0"].to_numpy()
        cut, parted = int(np.searchsorted(key, key[-1])), None
        yield table.slice(0, cut), True
        held = table.slice(cut)
        if len(held) > most:
            yield held, False
            held, parted = None, key[-1]
    if held is not None:
        yield held, True


def pairs_by_key(key: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of equal keys in a sorted array, step by step."""
    first = np.arange(len(key))
    for step in range(1, len(key)):
        first = first[first + step < len(key)]
        first = first[key[first] == key[first + step]]
        if not len(first):
            return
        yield first, first + step


class Matching:
    """Which sets may overlap by `percent`, judged by sizes and coordinates."""

    def __init__(self, percent: int):
        self.percent, self.least = percent, least_matches(percent)

    def equal(self, sizes: np.ndarray, marks: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Coordinates in which sets a and b agree, 0 if they don't match."""
        near = 100 * np.minimum(sizes[a], sizes[b]) >= self.percent * np.maximum(sizes[a], sizes[b])
        found = np.zeros(len(a), int)
        found[near] = (marks[a[near]] == marks[b[near]]).sum(axis=1)
        return np.where(found >= self.least, found, 0)


def postings(sets: DataFrame, matching: Matching) -> DataFrame:
    """Sets (key, set, size, marks) under the rarest of their coordinate-value
    pairs, sorted by these; those without a match under a key are left out."""
    def count(batches: Iterator[list]) -> Iterator[list]:
        counts = np.zeros(LEVELS, np.int64)
        for (signatures,) in batches:
            keys = fixed(signatures, 8 * COORDINATES).view(np.uint64)
            counts += np.bincount(keys.ravel().view(np.int64) & LEVELS - 1, minlength=LEVELS)
        yield [np.flatnonzero(counts), counts[counts > 0]]

    counts = np.zeros(LEVELS, np.int64)
    for level, n in (map_columns(sets.select("signature"), count, "level long, n long")
                     .groupBy("level").agg(F.sum("n")).collect()):
        counts[level] = n
    common, prefix = share(sets.sparkSession, counts), COORDINATES - matching.least + 1

    def post(batches: Iterator[list]) -> Iterator[list]:
        for names, sizes, signatures in batches:
            keys = fixed(signatures, 8 * COORDINATES).view(np.int64)
            order = np.lexsort((keys, common.value[keys & LEVELS - 1]))[:, :prefix]
            owner = np.repeat(np.arange(len(keys)), prefix)
            marks = (keys >> 48).astype(np.uint8)
            yield [np.take_along_axis(keys, order, axis=1).ravel(), names.take(pa.array(owner)),
                   sizes.to_numpy()[owner], binary(marks[owner])]

    def drop_lonely(batches: Iterator[list]) -> Iterator[list]:
        for table, whole in whole_keys(batches, PIECE):
            if whole and len(table):
                sizes, marks = table["2"].to_numpy(), fixed(table["3"], COORDINATES)
                met = np.zeros(len(table), bool)
                for a, b in pairs_by_key(table["0"].to_numpy()):
                    new = ~(met[a] & met[b])
                    a, b = a[new], b[new]
                    near = matching.equal(sizes, marks, a, b) > 0
                    met[a[near]] = met[b[near]] = True
                table = table.filter(pa.array(met))
            yield table.combine_chunks().to_batches()[0].columns if len(table) else [[]] * 4

    spread = map_columns(sets.select("set", "size", "signature"), post, POSTED)
    return map_columns(spread.repartition("key").sortWithinPartitions("key", "set"), drop_lonely, POSTED)


def first_pairs(posted: DataFrame, matching: Matching) -> DataFrame:
    """For each set the best of its first matches (a, b). Under a key, every set
    is compared with one before it, and with that at most FAN others are."""
    def run(batches: Iterator[list]) -> Iterator[list]:
        for keys, names, sizes, marks in batches:
            key = keys.to_numpy()
            place = np.arange(len(key)) - np.searchsorted(key, key)
            b = np.flatnonzero(place)
            a = b - place[b] + (place[b] - 1) // FAN
            equal = matching.equal(sizes.to_numpy(), fixed(marks, COORDINATES), a, b)
            yield [*(names.take(pa.array(x[equal > 0])) for x in (a, b)), equal[equal > 0]]

    found = map_columns(posted, run, "a binary, b binary, equal long")
    return found.groupBy("b").agg(F.max(F.struct("equal", "a")).alias("best")).select("best.a", "b")


class Groups:
    """Groups that are joined as links between them are found."""

    def __init__(self):
        self.above: dict = {}

    def top(self, name):
        while (above := self.above.get(name, name)) != name:
            self.above[name] = self.above.get(above, above)
            name = above
        return name

    def join(self, one, other) -> bool:
        """Whether the two were apart until now."""
        one, other = self.top(one), self.top(other)
        self.above[one] = other
        return one != other


def dealt(rows: DataFrame, key: str, pieces: str) -> DataFrame:
    """Rows of a key by steps in which each two of its pieces meet."""
    return (rows.withColumn("piece", F.pmod(F.xxhash64("set"), F.col(pieces)))
            .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col(pieces) - 1)))
            .withColumns({"step": F.xxhash64(key, F.least("piece", "with"), F.greatest("piece", "with")),
                          "alone": F.col("piece") == F.col("with")}))


def matching_groups(posted: DataFrame, roots: DataFrame, matching: Matching) -> DataFrame:
    """Links (a, b) that connect all groups (by their roots) with matches between
    their sets. Keys whose sets are all in one group are done with."""
    named = posted.join(roots, posted["set"] == roots["node"], "left").select(
        *posted.columns, F.coalesce("root", "set").alias("root"))
    open_ = (named.groupBy("key").agg(F.count("*").alias("n"), F.min("root").alias("one"), F.max("root").alias("other"))
             .filter("one != other").select("key", F.ceil(F.col("n") / PIECE).alias("pieces")))
    met = dealt(named.join(open_, "key"), "key", "pieces").select("step", "size", "marks", "root", "piece", "alone")

    def run(batches: Iterator[list]) -> Iterator[list]:
        for table, _ in whole_keys(batches):
            if not len(table):
                continue
            sizes, marks, groups = table["1"].to_numpy(), fixed(table["2"], COORDINATES), Groups()
            names, root = np.unique(fixed(table["3"], 16).view("V16").ravel(), return_inverse=True)
            piece, alone = table["4"].to_numpy(), table["5"].to_numpy()
            top = np.arange(len(names))
            for a, b in pairs_by_key(table["0"].to_numpy()):
                new = (top[root[a]] != top[root[b]]) & (alone[a] | (piece[a] != piece[b]))
                a, b = a[new], b[new]
                near = matching.equal(sizes, marks, a, b) > 0
                links = [x for x in np.unique(np.stack([root[a[near]], root[b[near]]], axis=1), axis=0).tolist()
                         if groups.join(*x)]
                if links:
                    top = np.array([groups.top(i) for i in range(len(names))])
                    yield [pa.array([names[i].tobytes() for i in side], pa.binary()) for side in zip(*links)]

    return map_columns(met.repartition("step").sortWithinPartitions("step"), run, "a binary, b binary").distinct()


def maybe_among(digests: DataFrame) -> Column:
    """Whether `digest` may be one of those given, told by a fixed number of
    bits: so that most other rows are left out before a join."""
    bit = F.col("digest").bitwiseAND(BITS - 1)
    words = digests.groupBy(F.shiftright(bit, 5).alias("word")).agg(
        F.bit_or(F.pow(F.lit(2), bit.bitwiseAND(31)).cast("long")).alias("bits")).collect()
    table = np.zeros(BITS // 32, np.uint32)
    table[[row["word"] for row in words]] = [row["bits"] for row in words]
    known = share(digests.sparkSession, table)

    @F.pandas_udf("boolean")
    def among(values: pd.Series) -> pd.Series:
        bits = values.to_numpy() & BITS - 1
        return pd.Series(known.value[bits >> 5] >> (bits & 31).astype(np.uint32) & 1 == 1)

    return among("digest")


def texts_of(wanted: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """`wanted` (set, ...) with a text that has that set of shingles."""
    found = written(sets.select("set", "source.*").join(wanted, "set"), "wanted-sets")
    docs = docs.filter(maybe_among(found.select(F.col("text_digest").alias("digest"))))
    return written(docs.join(found, docs["doc_id"].eqNullSafe(found["id"]) & (docs["digest"] == found["text_digest"]))
                   .select(*wanted.columns, "text").dropDuplicates(["set"]), "wanted-texts")


def confirmed(pairs: DataFrame, sets: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those pairs (a, b) of sets that overlap by `percent`, by their texts."""
    pairs = written(pairs, "matches")
    texts = texts_of(pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct(), sets, docs)

    def check(rows: Iterator[tuple]) -> Iterator[tuple]:
        yield from ((a, b) for a, b, one, other in rows if overlap(shingles(one, width), shingles(other, width), percent))

    sides = [texts.select(F.col("set").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab"]
    both = pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b")
    return written(map_rows(both, check, "a binary, b binary"), "links")


def linked_groups(near: DataFrame, roots: DataFrame, sets: DataFrame, docs: DataFrame, width: int,
                  percent: int) -> DataFrame:
    """Links (a, b) between groups, by their roots, with texts that overlap.

    `near` (a, b) connects the groups that may have any to clusters. A cluster's
    texts are compared in one step, or if they are too many in steps for each
    two of its pieces.
    """
    clusters = connected(near)
    members = (sets.join(roots, sets["set"] == roots["node"], "left")
               .select("set", "size", F.coalesce("root", "set").alias("group"))
               .join(clusters.select(F.col("node").alias("group"), F.col("root").alias("cluster")), "group"))
    wanted = written(members, "clusters")
    steps = wanted.groupBy("cluster").agg(F.ceil(F.sum("size") / GATHERED).alias("pieces"))
    texts = texts_of(wanted, sets.drop("size"), docs).join(steps, "cluster")
    rows = dealt(texts, "cluster", "pieces").repartition("step").sortWithinPartitions("step", "group")

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, own in groupby(rows, itemgetter(0)):
            yield from compare([(group, piece, alone, shingles(text, width)) for _, group, piece, alone, text in own])

    def compare(own: list[tuple]) -> Iterator[tuple]:
        count = Counter(row[0] for row in own)
        own.sort(key=lambda row: (count[row[0]], row[0]))  # the largest group comes last and meets only others
        sizes = np.array([len(row[3]) for row in own])
        marks = np.stack([signature(row[3], FINE).astype(np.uint8) for row in own])
        ends = np.cumsum([count[group] for group in dict.fromkeys(row[0] for row in own)])
        top = np.repeat(ends, np.diff(ends, prepend=0))  # what links have joined has one value
        for i, end in enumerate(top.tolist()):
            near = end + np.flatnonzero((top[end:] != top[i]) & (
                100 * np.minimum(sizes[end:], sizes[i]) >= percent * np.maximum(sizes[end:], sizes[i])))
            near = near[(marks[near] == marks[i]).sum(axis=1) >= fine]
            for j in near.tolist():
                (a, piece, alone, one), (b, other_piece, _, other) = own[i], own[j]
                if (alone or piece != other_piece) and top[i] != top[j] and overlap(one, other, percent):
                    top[top == top[i]] = top[j]
                    yield a, b

    fine = least_matches(percent, FINE)
    return written(map_rows(rows.select("step", "group", "piece", "alone", "text"), run, "a binary, b binary"), "links")


def link_overlaps(docs: DataFrame, width: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Each row of `docs` (doc_id, text) with its group: doc_id, n_shingles,
    component_id, kept.

    Texts are linked if at least `percent` of the distinct word shingles that
    either has are in both; the group is the smallest doc_id that links reach,
    and that document is kept. Texts without words, null or empty, are linked
    with nothing. Repeated rows stay and share their group. A row without doc_id
    gets the group of its text, null if none there has an id.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))

    def describe(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, digest in rows:
            found = shingles(text, width)
            name = hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None
            yield doc_id, digest, len(found), name, signature(found).tobytes() if len(found) else None

    marked = written(map_rows(docs, describe, "doc_id long, digest long, size long, set binary, signature binary"),
                     "shingle-sets")
    sets = written(marked.filter("size > 0").groupBy("set").agg(
        F.min("doc_id").alias("least"), F.min("size").alias("size"), F.min("signature").alias("signature"),
        F.min(F.struct(F.col("doc_id").alias("id"), F.col("digest").alias("text_digest"))).alias("source")), "sets")
    matching = Matching(percent)
    posted = written(postings(sets, matching), "postings")
    roots = connected(confirmed(first_pairs(posted, matching), sets, docs, width, percent))
    near = written(matching_groups(posted, roots, matching), "matching-groups")
    joined = connected(linked_groups(near, roots, sets, docs, width, percent)).select(
        F.col("node").alias("root"), F.col("root").alias("top"))
    grouped = (sets.join(roots, sets["set"] == roots["node"], "left")
               .select("set", "least", F.coalesce("root", "set").alias("root"))
               .join(joined, "root", "left").select("set", "least", F.coalesce("top", "root").alias("root")))
    groups = grouped.groupBy("root").agg(F.min("least").alias("group"))
    named = grouped.join(groups, "root").select("set", "group")
    found = marked.join(named, "set", "left").withColumn(
        "component_id", F.when(F.col("size") > 0, F.col("group")).otherwise(F.col("doc_id")))
    return found.select("doc_id", F.col("size").alias("n_shingles"), "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
