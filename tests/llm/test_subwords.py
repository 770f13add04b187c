"""Encoding and packing against the tokenizers' own libraries."""

import gc
import os

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgermatch.llm.byte_pieces import BytePieces, _load, build_model
from ledgermatch.llm.packing import cut, pack_documents
from ledgermatch.llm.subwords import SPLIT, read_ranks
from ledgermatch.llm.tasks import map_rows

TEXTS = ["it's  two  spaces", "a\n\nb \n c\t\td", " \n", "we'll  see　x ", "日本語 text 🙂 \x1c!", "<|endoftext|> in <|endoftext|>a",
         "\nstart", "end \n", "a\r\n b", "don't 12345 ... ---"]


def test_model_encodes_as_the_ranks_do(tokenizers):
    ranks = read_ranks(os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken"))
    encode, tokens = _load(build_model(ranks))
    wanted = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.sampled_from("ab é'sT1 \n\t.! 日") | st.characters(exclude_categories=["Cs"])))
    def check(text):
        ids = np.frombuffer(encode(text), "<u4").tolist()
        assert ids == wanted.encode_ordinary(text)
        assert b"".join(tokens[i] for i in ids) == text.encode()

    check()
    for text in TEXTS:
        assert np.frombuffer(encode(text), "<u4").tolist() == wanted.encode_ordinary(text)


def test_columns_round_trip(spark, odd_docs, tokenizers):
    pieces = BytePieces(spark, os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken"))
    rows = (odd_docs.withColumn("ids", pieces.encode(F.col("text")))
            .withColumn("back", pieces.decode(F.col("ids"))).collect())
    assert len(rows) == odd_docs.count()
    assert all(bytes(r["back"]) == (r["text"] or "").encode() for r in rows)


def test_cut_lengths():
    for n in range(1, 3000):
        pieces = cut(n, 1024)
        assert sum(pieces) == n and len(pieces) <= n // 1024 + 5 and min(pieces) > 0


def test_packing_keeps_every_id_once(docs, odd_docs, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    all_docs = docs([(1000 + i, t) for i, t in enumerate(TEXTS * 30)]).unionByName(
        odd_docs.filter("doc_id < 100")).repartition(3)
    pieces = pack_documents(all_docs, path).toPandas()
    own = Tokenizer.from_file(path)
    by_doc = {i: g.sort_values("start") for i, g in pieces.groupby("doc_id")}
    for row in all_docs.collect():
        found = by_doc[row["doc_id"]]
        ids = np.frombuffer(b"".join(found["ids"]), "<u4").tolist()
        assert ids == own.encode(row["text"] or "", add_special_tokens=False).ids + [0]
        assert (found["doc_tokens"] == len(ids)).all()
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        ends = (sequence["offset"] + sequence["length"]).tolist()
        assert sequence["offset"].tolist() == [0, *ends[:-1]] and ends[-1] <= 1024


def test_empty_table(docs, tokenizers):
    assert pack_documents(docs([]), os.path.join(tokenizers, "byte_bpe_50k.json")).count() == 0


def test_packing_leaves_no_pieces_in_workers(docs, tokenizers):
    def held(rows):
        list(rows)
        yield (sum(type(x).__name__ == "_Pieces" and "remembered" in x for x in gc.get_objects()),)

    some = docs([(i, "a remembered word") for i in range(40)]).repartition(4)
    assert pack_documents(some, os.path.join(tokenizers, "byte_bpe_50k.json")).count() > 0
    assert {row.n for row in map_rows(some.select("doc_id"), held, "n long").collect()} == {0}
