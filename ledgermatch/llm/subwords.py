"""Encoding texts by byte-level BPE vocabularies, word by word from a cache.

Splitting patterns of byte-level BPE never join what stands on both sides of
white space, so a text can be encoded in pieces that each begin at a white
space character after a visible one. Few distinct pieces make up most of a
corpus, and a cache of their ids does most of the work.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable

import numpy as np

CACHE_PIECES = 800_000

# The split pattern of the vocabularies.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
         r"|\s+(?!\S)|\s+")


class _Spaces(Exception):
    """A text has white space that its pieces can't be cut at."""


class _Pieces(dict):
    """Packed ids by piece; a piece stands for itself after one space, or for
    itself alone if it begins with a line feed."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode
        self.marks = {mark: encode(mark) for mark in ".,"}

    def __missing__(self, piece: str) -> bytes:
        if piece[-1:] in self.marks and piece[-2:-1].isalpha():
            # A mark after a letter is always split off.
            ids = self[piece[:-1]] + self.marks[piece[-1]]
        else:
            word = piece[1:] if piece[:1] == "\n" else piece
            if not word or word[0].isspace() or word[-1].isspace():
                raise _Spaces
            ids = self.encode(piece if piece[0] == "\n" else f" {piece}")
        if len(self) < CACHE_PIECES:
            self[piece] = ids
        return ids


def by_pieces(encode: Callable[[str], bytes]) -> Callable[[str | None], bytes]:
    """`encode`, which gives a text's packed ids, made fast for many texts."""
    pieces = _Pieces(encode)

    def whole(text: str | None) -> bytes:
        if not text:
            return b""
        first, *rest = text.replace("\n", " \n").split(" ")
        if not first or first[-1].isspace():
            return encode(text)
        try:
            return encode(first) + b"".join(map(pieces.__getitem__, rest))
        except _Spaces:
            return encode(text)

    return whole


def pack(ids) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.asarray(ids, "<u4").tobytes()


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a .tiktoken file with their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_characters() -> dict[str, int]:
    """The character that byte-level vocabularies in JSON write for each byte:
    printable Latin-1 characters for themselves, others from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(data: bytes) -> tuple[dict[bytes, int], dict[str, int]]:
    """Tokens and special tokens of a byte-level BPE vocabulary in JSON."""
    spec = json.loads(data)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte = byte_characters()
    return {bytes(map(byte.__getitem__, token)): i
            for token, i in spec["model"]["vocab"].items() if token not in special}, special
