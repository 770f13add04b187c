"""Byte-level BPE run by a sentencepiece model made from the vocabulary.

No tokenizer is trained: each token becomes a piece of the model, one
character for each byte, scored by its negative rank. Sentencepiece then joins
the pairs with the highest score first, which is the order of the ranks.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm.subwords import SPLIT, by_pieces, pack, read_ranks
from ledgermatch.llm.tasks import share

# Pieces write visible ASCII as it is, and any other byte b as the letter
# U+0100 + b, which no normalisation alters.
LETTERS = {b: 0x100 + b for b in range(256) if not 0x21 <= b <= 0x7E}
BLANK = chr(LETTERS[0x20])


def to_letters(data: bytes) -> str:
    return data.decode("latin-1").translate(LETTERS)


def from_letters(piece: str) -> bytes:
    return bytes(ord(letter) & 0xFF for letter in piece)


def build_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece model whose ids are the tokens' ranks.

    Ranks must be the integers from 0 on; the unknown piece takes the next id.
    """
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    for rank, token in enumerate(sorted(ranks, key=ranks.__getitem__)):
        if ranks[token] != rank:
            raise ValueError(f"rank {rank} is missing from the vocabulary")
        model.pieces.add(piece=to_letters(token), score=-rank,
                         type=proto.ModelProto.SentencePiece.NORMAL)
    model.pieces.add(piece="<unk>", score=0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    spec = model.trainer_spec
    spec.model_type = proto.TrainerSpec.BPE
    spec.vocab_size = len(model.pieces)
    spec.unk_id, spec.bos_id, spec.eos_id, spec.pad_id = len(ranks), -1, -1, -1
    rules = model.normalizer_spec
    rules.name = "identity"
    rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
    return model.SerializeToString()


@functools.lru_cache(maxsize=2)
def _load(model: bytes):
    """The encoder and the bytes of each id; kept while a Python worker lives."""
    import regex
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    split = regex.compile(SPLIT).findall

    def encode(text: str) -> bytes:
        plain = text.isascii() and text.isprintable()
        return pack([i for word in split(text) for i in processor.encode(
            word.replace(" ", BLANK) if plain else to_letters(word.encode()))])

    tokens = [from_letters(processor.id_to_piece(i)) for i in range(len(processor) - 1)]
    return by_pieces(encode), tokens


class BytePieces:
    """Columns that encode texts to ids and decode ids to bytes.

    Ids are packed as little-endian unsigned 32-bit integers in a binary
    column. A null or empty text has no ids, and no ids decode to no bytes.
    The model is a few hundred kB, whatever the size of the corpus.
    """

    def __init__(self, spark: SparkSession, rank_file: str):
        self._model = share(spark, build_model(read_ranks(rank_file)))

    def encode(self, text: Column) -> Column:
        model = self._model

        @F.pandas_udf("binary")
        def ids(texts: pd.Series) -> pd.Series:
            encode, _ = _load(model.value)
            return pd.Series([encode(t) for t in texts], dtype=object)

        return ids(text)

    def decode(self, ids: Column) -> Column:
        model = self._model

        @F.pandas_udf("binary")
        def data(packed: pd.Series) -> pd.Series:
            token = _load(model.value)[1].__getitem__
            return pd.Series([b"".join(map(token, np.frombuffer(p or b"", "<u4").tolist()))
                              for p in packed], dtype=object)

        return data(ids)
