"""Recursions over many sequences of different length at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_BYTES = 8 << 20


class TimeMajor:
    """An order in which the first elements of all sequences come first, then
    the second ones, and so on; sequences are in the order of their lengths."""

    def __init__(self, lengths: np.ndarray):
        lengths = np.asarray(lengths, np.int64)
        order = np.argsort(-lengths, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        steps = int(lengths.max(initial=0))
        # How many sequences are longer than each step, and where its elements begin.
        self.active = len(lengths) - np.searchsorted(lengths[order[::-1]], np.arange(steps), side="right")
        self.first = np.cumsum(self.active) - self.active
        starts = np.cumsum(lengths) - lengths
        step = np.arange(lengths.sum()) - np.repeat(starts, lengths)
        self.place = self.first[step] + np.repeat(rank, lengths)
        self.rank = rank

    def steps(self) -> list[slice]:
        return [slice(a, a + n) for a, n in zip(self.first.tolist(), self.active.tolist())]


def blocks(rows: Iterator[tuple], size) -> Iterator[list[tuple]]:
    """Rows in lists of about 8 MB, as `size` tells of each; one row at least."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row)
        if total >= BLOCK_BYTES:
            yield held
            held, total = [], 0
    if held:
        yield held


class HashTable:
    """Positions of known 64-bit hashes, looked up for whole arrays."""

    def __init__(self, known: np.ndarray):
        known = np.asarray(known, np.uint64)
        bits = max(10, int(len(known) * 8).bit_length())
        self.shift = np.uint64(64 - bits)
        order = np.argsort(known, kind="stable")
        self.hashes, self.positions = known[order], order
        # For each leading part, where its hashes begin in the sorted ones.
        self.begin = np.searchsorted(self.hashes >> self.shift, np.arange((1 << bits) + 1, dtype=np.uint64))
        self.longest = int(np.diff(self.begin).max(initial=0))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each hash among the known ones, or -1."""
        out = np.full(len(hashes), -1, np.int64)
        lead = (hashes >> self.shift).astype(np.int64)
        begin, end = self.begin[lead], self.begin[lead + 1]
        left = np.flatnonzero(begin < end)
        for step in range(self.longest):
            at = begin[left] + step
            hit = self.hashes[at] == hashes[left]
            out[left[hit]] = self.positions[at[hit]]
            left = left[~hit & (at + 1 < end[left])]
        return out
