"""Fingerprints that keep every shingle hash below a fixed threshold.

A sketch holds the same share of any text's shingles, and a few more of a text
with hardly any below the threshold. Its size follows the text, and a short
text's containment in a much longer one can be told from the hashes that both
sketches would hold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm.tasks import find_package
from ledgermatch.llm.words import rolling

SHINGLE_BYTES = 16
SCALE = 8
LEAST = 16
DIGITS = 12  # 48 bits are plenty to tell the shingles of two texts apart
BLOCK = 1 << 22


def sketch(text: str | None, scale: int = SCALE) -> np.ndarray:
    """The hashes of the text's 16-byte shingles that lie below 1/scale of their
    range, and the 16 smallest in any case."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    width, limit = min(SHINGLE_BYTES, len(data)), np.uint64((1 << 64) // scale)
    kept = []
    for start in range(0, len(data) - width + 1, BLOCK):
        hashes = rolling(data[start:start + BLOCK + width - 1].astype(np.uint64) + np.uint64(1), width)
        below = np.unique(hashes[hashes < limit])
        kept.append(below if len(below) >= LEAST else np.unique(hashes)[:LEAST])
    found = np.unique(np.concatenate(kept))
    return found[:max(LEAST, np.searchsorted(found, limit))]


def written_out(hashes: np.ndarray) -> str:
    """A sketch as text: its hashes in order, in hexadecimal, joined by spaces."""
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :DIGITS // 2].tobytes().hex(" ", DIGITS // 2)


def fingerprint(text: Column, scale: int = SCALE) -> Column:
    """The sketch of a text as hexadecimal hashes in order, joined by spaces.

    Only a null or empty text has the empty fingerprint. Short texts, and long
    ones that repeat themselves, may have hardly a hash below the threshold, so
    every text keeps its 16 smallest hashes at least, or all if it has fewer.
    """
    find_package(SparkSession.active())

    @F.pandas_udf("string")
    def sketches(texts: pd.Series) -> pd.Series:
        return pd.Series([written_out(sketch(t, scale)) for t in texts], dtype=object)

    return sketches(text)


def likeness(one: Column, other: Column, scale: int = SCALE) -> Column:
    """How much of the smaller fingerprint the larger one contains, 0 to 1.

    Only hashes in the range that both fingerprints hold in full are counted.
    Where one has none there, as may happen to a text of a few dozen bytes
    beside a long one, likeness can't be told and is null. Two empty
    fingerprints are alike; an empty one is unlike any other. `scale` is that
    of the fingerprints.
    """
    threshold = F.lit(f"{(1 << 4 * DIGITS) // scale:0{DIGITS}x}")

    def last(hashes: Column) -> Column:
        return F.substring(hashes, -DIGITS, DIGITS)

    def size(hashes: Column) -> Column:
        return (F.octet_length(hashes) + 1) / (DIGITS + 1)

    def end(hashes: Column) -> Column:
        """What follows, as text, all hashes of the range held in full."""
        return F.when(size(hashes) < LEAST, "g").otherwise(F.greatest(F.concat(last(hashes), F.lit("g")), threshold))

    def counted(hashes: Column, before: Column) -> Column:
        # Only sketches that go beyond the threshold are ever split here, and those are small.
        ordered = F.sort_array(F.array_append(F.split(hashes, " "), before))
        return F.when(last(hashes) < before, size(hashes)).otherwise(F.array_position(ordered, before) - 1)

    shared = F.size(F.array_intersect(F.split(one, " "), F.split(other, " ")))
    least = F.least(counted(one, end(other)), counted(other, end(one)))
    return F.when(one == other, 1.0).when((one == "") | (other == ""), 0.0).otherwise(F.try_divide(shared, least))
