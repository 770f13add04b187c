"""Packing documents into training sequences by harmonic classes.

A class holds the pieces of which k fit into a sequence, and fills each of
its sequences with exactly k pieces. Documents may be cut, so all but the tail
of a document is cut to lengths that fill a sequence without rest. Every task
packs what it reads, so no document is moved and any number of tasks can work.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator

from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgermatch.llm.subwords import SPLIT, by_pieces, pack, read_vocabulary
from ledgermatch.llm.tasks import map_rows, share

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


def cut(n: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: whole sequences, then at most one each
    of a half to a sixteenth of a sequence, then a tail below that."""
    pieces, rest = [capacity] * (n // capacity), n % capacity
    size = capacity // 2
    while size >= max(1, capacity // 16) and rest:
        if rest >= size:
            pieces.append(size)
            rest -= size
        size //= 2
    return pieces + [rest] * (rest > 0)


@functools.lru_cache(maxsize=8)
def classes(capacity: int) -> list[int]:
    """For each length, how many pieces share a sequence: powers of two for
    the lengths that documents are cut to, then counts that grow by an eighth,
    so that few classes leave little room."""
    counts = [1, 2, 4, 8, 16]
    while counts[-1] < capacity:
        counts.append(min(capacity, -(-counts[-1] * 9 // 8)))
    return [0] + [max(k for k in counts if k * n <= capacity) for n in range(1, capacity + 1)]


class Packer:
    """Gives the pieces of one task their sequences."""

    def __init__(self, capacity: int, first: int):
        self.capacity, self.next = capacity, first
        self.count = classes(capacity)
        self.open: dict[int, list[tuple]] = defaultdict(list)

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield (*piece, self.next, offset)
            offset += piece[2]
        self.next += 1

    def add(self, piece: tuple) -> Iterator[tuple]:
        """Takes (doc_id, start, length, ...); gives what is now complete."""
        k = self.count[piece[2]]
        self.open[k].append(piece)
        if len(self.open[k]) == k:
            yield from self._close(self.open.pop(k))

    def finish(self) -> Iterator[tuple]:
        """Packs what is left of all classes, the longest pieces first."""
        left = sorted((p for pieces in self.open.values() for p in pieces), key=lambda p: -p[2])
        self.open.clear()
        held, room = [], self.capacity
        for piece in left:
            if piece[2] > room:
                yield from self._close(held)
                held, room = [], self.capacity
            held.append(piece)
            room -= piece[2]
        if held:
            yield from self._close(held)


@functools.lru_cache(maxsize=1)
def _encoding(vocabulary: bytes):
    """Kept while a Python worker lives, unlike the pieces that a task has met:
    those would take memory from all that runs on the executor later."""
    import tiktoken

    tokens, special = read_vocabulary(vocabulary)
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens=special)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024,
                   end_id: int = 0) -> DataFrame:
    """Every document's ids, and `end_id` after them, in pieces of sequences.

    vocabulary: path of a byte-level BPE file in JSON whose ids follow the
    order of its merges. One row for each piece: its place in the document
    (start, length), its ids (packed little-endian unsigned 32-bit integers),
    the document's ids in all, and its place in a sequence of at most
    `capacity` ids. A null or empty text has the end id alone. Rows that repeat
    a document are packed again. Besides the room that short tails leave, at
    most one sequence of each task stays partly empty.
    """
    with open(vocabulary, "rb") as file:
        spec = share(docs.sparkSession, file.read())

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoding = _encoding(spec.value)
        encode = by_pieces(lambda text: pack(encoding.encode(text, allowed_special="all")))
        packer = Packer(capacity, TaskContext.get().partitionId() << 32)
        for doc_id, text in rows:
            ids, start = encode(text) + pack([end_id]), 0
            for n in cut(len(ids) // 4, capacity):
                piece = ids[4 * start:4 * (start + n)]
                yield from packer.add((doc_id, start, n, piece, len(ids) // 4))
                start += n
        yield from packer.finish()

    return map_rows(docs.select("doc_id", "text"), run, PIECES)
