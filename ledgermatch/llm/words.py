"""Words and rolling hashes of texts, as numpy arrays inside Spark tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Odd multipliers for polynomial hashes modulo 2^64 and for the final mixing.
BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)
MIX2 = np.uint64(0x94D049BB133111EB)

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay. Null becomes the empty text.

    `lower` does the same and is faster where all characters are ASCII.
    """
    text = F.coalesce(text, F.lit(""))
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())))


def residue(doc_id: Column, modulus: int = 5) -> Column:
    """crc32 of the id's decimal text modulo `modulus`: a stable split of rows."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % modulus


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * MIX
    h = (h ^ (h >> np.uint64(27))) * MIX2
    return h ^ (h >> np.uint64(31))


def rolling(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of each `width` consecutive values, in their order.

    Windows of one value are doubled until they reach the width, so the work
    for each value grows with the logarithm of the width.
    """
    n = len(values) - width + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    out, done, block, size = None, 0, values, 1
    factor = np.array([BASE])  # as an array it may overflow, which is meant
    while size <= width:
        if width & size:
            part = block[done:done + n]
            out = part if out is None else out * factor + part
            done += size
        if size * 2 <= width:
            block = block[:len(block) - size] * factor + block[size:]
            factor = factor * factor
        size *= 2
    return mix(out)


_powers = np.ones(1, np.uint64)


def powers(n: int) -> np.ndarray:
    """At least `n` successive powers of BASE."""
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 4096), BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps)
    return _powers


def runs(member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(member, prepend=False, append=False))
    return edges[::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span; spans are in order and not empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum(), dtype=np.int32)
    place -= np.repeat(first.astype(np.int32), lengths)
    sums = data[place + np.repeat(starts.astype(np.int32), lengths)].astype(np.uint64)
    sums += np.uint64(1)
    sums *= powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(sums, first) ^ (lengths.astype(np.uint64) << np.uint64(56)))


# True at the bytes that separate words: space, tab, line feed, vertical tab,
# form feed and carriage return.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each white-space separated word of a UTF-8 text."""
    data = np.frombuffer(text, np.uint8)
    return span_hashes(data, *runs(~SPACE[data]))
