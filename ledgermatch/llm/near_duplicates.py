"""SimHash near-duplicates, found by decoding fingerprints with a Golay code.

The binary Golay code has 4,096 codewords of 23 bits, and every 23-bit value
lies within three bits of exactly one. Two values that differ in two bits or
fewer share a codeword within four bits of both, so the codewords within four
bits (one or six of them) are keys by which such values meet.

A fingerprint has 64 bits, cut into three segments. Where two fingerprints
differ in at most four bits, either one segment is equal and another differs
in at most two bits, or every segment differs in one or two. Keys for both
cases bring all such pairs together, and the distance is then verified.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.tasks import map_columns, map_rows, written

MAX_BITS = 4
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit, bits
HUBS = 4_096
DEALT = 100_000  # links for each task, if there are many
HELD = 1_000_000  # nodes whose links a task holds at once
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The bits set in over half of the XXH64 hashes (seed 42) of the text's
    word shingles. A shorter text is one shingle; no words give zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle, len(words)) - 1
    spans = zip(starts[:len(words) - last].tolist(), ends[last:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at:at + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


@functools.cache
def _decoder() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits; by remainder, the up to six patterns of
    at most four bits that lead to a codeword, and how many there are."""
    def remainder(value: int) -> int:
        for bit in range(22, 10, -1):
            if value >> bit & 1:
                value ^= GENERATOR << (bit - 11)
        return value

    upper = np.array([remainder(v << 11) for v in range(4096)], np.uint32)
    single = [remainder(1 << bit) for bit in range(23)]
    found: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            found[functools.reduce(int.__xor__, (single[b] for b in bits), 0)].append(
                sum(1 << b for b in bits))
    patterns = np.array([(p * 6)[:6] for p in found], np.uint32)
    return upper, patterns, np.array([len(p) for p in found])


def codewords_near(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the codewords within four bits of each value, in six columns,
    and how many of the columns count."""
    upper, patterns, counts = _decoder()
    rest = upper[values >> np.uint32(11)] ^ (values & np.uint32(2047))
    return (values[:, None] ^ patterns[rest]) >> np.uint32(11), counts[rest]


def keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys that fingerprints within four bits share, and whose they are."""
    parts = [((fingerprints >> np.uint64(at)) & np.uint64((1 << n) - 1)).astype(np.uint32)
             for at, n in SEGMENTS]
    near, counts = zip(*map(codewords_near, parts))
    valid = [np.arange(6) < c[:, None] for c in counts]
    near = [n.astype(np.uint64) for n in near]
    out, owners = [], []

    def add(kind: int, key: np.ndarray, ok: np.ndarray) -> None:
        out.append(key[ok] | np.uint64(kind << 40))
        owners.append(np.repeat(np.arange(len(fingerprints)), ok.reshape(len(ok), -1).sum(axis=1)))

    for kind, (equal, close) in enumerate(permutations(range(3), 2)):
        add(kind, parts[equal].astype(np.uint64)[:, None] << np.uint64(12) | near[close], valid[close])
    a, b, c = near
    add(6, a[:, :, None, None] << np.uint64(24) | b[:, None, :, None] << np.uint64(12) | c[:, None, None, :],
        valid[0][:, :, None, None] & valid[1][:, None, :, None] & valid[2][:, None, None, :])
    return np.concatenate(out), fingerprints[np.concatenate(owners)]


def forest(values: np.ndarray, bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links that connect what is connected by distances up to `bits`: one less
    than there are values in each connected part, not all pairs."""
    links, rest = [], values
    while len(rest) > 1:
        open_, rest = [rest[0]], rest[1:]
        while open_ and len(rest):
            value = open_.pop()
            near = np.bitwise_count(rest ^ value) <= bits
            links.extend((int(value), int(x)) for x in rest[near])
            open_.extend(rest[near])
            rest = rest[~near]
    return links


class Hubs:
    """A few fingerprints that all tasks know, and which of them are connected.

    In a large group most fingerprints lie near a hub. Linked to that, they
    need no links among each other, of which each of their keys would add some.
    """

    def __init__(self, values: np.ndarray):
        self.values, self.links = values, forest(values)
        part: dict[int, int] = {}
        for a, b in self.links:  # a forest's links lead away from its roots
            part[b] = part.setdefault(a, a)
        self.parts = np.array([part.get(v, v) for v in values.tolist()], np.uint64)

    def near(self, values: np.ndarray) -> np.ndarray:
        """The position of a hub within four bits of each value, or -1."""
        found = np.full(len(values), -1)
        for at in range(0, len(values) if len(self.values) else 0, 250):
            close = np.bitwise_count(values[at:at + 250, None] ^ self.values) <= MAX_BITS
            found[at:at + 250] = np.where(close.any(axis=1), close.argmax(axis=1), -1)
        return found

    def apart(self, pairs: np.ndarray) -> np.ndarray:
        """False for pairs that hubs connect already."""
        if not len(self.values):
            return np.ones(len(pairs), bool)
        a, b = self.near(pairs[:, 0]), self.near(pairs[:, 1])
        return (a < 0) | (b < 0) | (self.parts[a] != self.parts[b])


def _links(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough to connect them."""
    order = F.xxhash64("fingerprint")
    # An eighth at most, so that keys find most links however few fingerprints there are.
    chosen = (fingerprints.filter(order < -(1 << 63) + (1 << 61)).orderBy(order, "fingerprint")
              .limit(HUBS).collect())
    hubs = Hubs(np.array([r["fingerprint"] for r in chosen], np.int64).view(np.uint64))

    def to_hubs(batches: Iterator[list]) -> Iterator[list]:
        for (column,) in batches:
            values = column.to_numpy().view(np.uint64)
            near = hubs.near(values) if len(values) else np.zeros(0, int)
            values, ends = values[near >= 0], hubs.values[near[near >= 0]]
            yield [x[values != ends].view(np.int64) for x in (ends, values)]

    def spread(batches: Iterator[list]) -> Iterator[list]:
        for (column,) in batches:
            values = column.to_numpy().view(np.uint64)
            for at in range(0, len(values), 1000):
                yield [x.view(np.int64) for x in keys(values[at:at + 1000])]

    def meet(batches: Iterator[list]) -> Iterator[list]:
        key, value = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        known: set[tuple[int, int]] = set()

        def linked(key: np.ndarray, value: np.ndarray) -> list:
            edges = np.flatnonzero(np.diff(key)) + 1
            starts, ends = np.concatenate([[0], edges]), np.concatenate([edges, [len(key)]])
            several = ends - starts > 1
            new = {link for a, b in zip(starts[several], ends[several]) for link in forest(value[a:b])}
            new -= known
            if len(known) < 1_000_000:  # what a task has sent before is left out, as far as it remembers
                known.update(new)
            pairs = np.array(sorted(new), np.uint64).reshape(-1, 2)
            pairs = pairs[hubs.apart(pairs)].view(np.int64)
            return [pairs[:, 0], pairs[:, 1]]

        for k, v in batches:
            key = np.concatenate([key, k.to_numpy()])
            value = np.concatenate([value, v.to_numpy().view(np.uint64)])
            if len(key) and key[0] != key[-1]:  # the last key may go on in the next batch
                cut = np.searchsorted(key, key[-1])
                yield linked(key[:cut], value[:cut])
                key, value = key[cut:], value[cut:]
        if len(key):
            yield linked(key, value)

    spread_out = map_columns(fingerprints, spread, "key long, fingerprint long")
    sorted_ = spread_out.repartition("key").sortWithinPartitions("key", "fingerprint")
    # As an Arrow table, which needs no further Python workers to become rows.
    between_hubs = fingerprints.sparkSession.createDataFrame(pa.table(
        list(np.array(hubs.links, np.uint64).reshape(-1, 2).view(np.int64).T.copy()), names=["a", "b"]))
    return (map_columns(sorted_, meet, "a long, b long")
            .unionByName(map_columns(fingerprints, to_hubs, "a long, b long")).unionByName(between_hubs).distinct())


def shorten(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Links (a, b, changed) that connect the same nodes as those given, each
    node with the least that it reaches by the links held at once.

    The links of each a follow one another and are always held together.
    """
    above: dict = {}
    given: dict = {}  # b of each a, None if that has changed or there are several

    def top(node):
        while (up := above.setdefault(node, node)) != node:
            above[node] = above[up]
            node = up
        return node

    def stars() -> Iterator[tuple]:
        for node in above:
            if (least := top(node)) != node:
                yield node, least, given.get(node) != least

    last = None
    for a, b, changed in rows:
        if len(above) > HELD and a != last:
            yield from stars()
            above.clear()
            given.clear()
        last = a
        if changed or given.setdefault(a, b) != b:
            given[a] = None
        one, other = top(a), top(b)
        above[max(one, other)] = min(one, other)
    yield from stars()


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node that `links` (a, b) join to another: the
    least node reachable.

    Links lead from a node to a lesser one. Every round, tasks link their nodes
    with the least that they see connected, then links skip a node: they lead to
    where that node's own link leads. Their number never grows, and the number of
    rounds grows with the logarithm of the longest path. Rounds end when no link
    changes. There are as many tasks as the links need, or as can run at once.
    """
    kind = links.schema["a"].dataType.simpleString()
    schema = f"a {kind}, b {kind}, changed boolean"
    # Shortened before they are dealt by node, so that no node has more links than there are tasks.
    links = written(map_rows(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"),
                                          F.lit(True).alias("changed")), shorten, schema), "links")
    tasks = max(links.sparkSession.sparkContext.defaultParallelism, links.count() // DEALT)
    while True:
        dealt = links.repartition("a").coalesce(tasks).sortWithinPartitions("a")
        links = written(map_rows(dealt, shorten, schema), "links")
        if links.filter("changed").isEmpty():
            return (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
                    .union(links.select("b", "b").distinct()))
        over = links.groupBy(F.col("a").alias("via")).agg(F.min("b").alias("above"))
        links = links.join(over, links["b"] == over["via"], "left").select(
            "a", F.coalesce("above", "b").alias("b"), F.col("via").isNotNull().alias("changed"))


def near_duplicates(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """Each document's fingerprint and group: doc_id, fingerprint (as a long),
    component_id.

    Documents whose fingerprints differ in at most four bits are linked, and
    the group is the smallest doc_id that links reach. A-Z are lower-cased. A
    text without words, null or empty, has fingerprint zero and is linked like
    any other. Repeated rows stay and share their group; a row without doc_id
    gets the group of its fingerprint, null if none there has an id.
    """
    def prints(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            value = fingerprint(text, shingle)
            yield doc_id, value - (value >> 63 << 64)

    marked = written(map_rows(docs.select("doc_id", "text"), prints, "doc_id long, fingerprint long"),
                     "fingerprints")
    least = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = connected(_links(least.select("fingerprint")))
    grouped = (least.join(roots, least["fingerprint"] == roots["node"], "left")
               .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    groups = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    return (marked.join(grouped.join(groups, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))
