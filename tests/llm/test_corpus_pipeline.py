"""Every stage of the corpus pipeline on odd rows and clashing column names.

All texts are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from ledgermatch.llm.tasks import written

CLASHES = ("locator", "_locator", "Language", "n_words", "n_removed", "digest", "component_id", "spans", "marks")
ENGLISH = "the quick brown fox number {} jumps over the lazy dog while they were watching this with their friends"
GERMAN = "der schnelle braune fuchs nummer {} springt nicht weit und die anderen haben sich schon wieder versteckt"


@pytest.fixture(scope="module")
def corpus(spark):
    def make(rows):
        df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        own = {c: F.concat(F.lit(f"{c} of "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))) for c in CLASHES}
        return written(df.withColumns({"n_chars": F.length("text").cast("long"), **own}), "made-up-documents")
    return make


def result(stage, docs):
    """(doc_id, text) of what a stage returns, whose other columns must be as they were."""
    found = stage(docs.sparkSession, docs, "")
    assert found.columns == docs.columns
    rows = found.collect()
    for row in rows:
        name = "none" if row["doc_id"] is None else row["doc_id"]
        assert [row[c] for c in CLASHES] == [f"{c} of {name}" for c in CLASHES]
        assert row["n_chars"] == (None if row["text"] is None else len(row["text"]))
    return sorted(((r["doc_id"], r["text"]) for r in rows), key=str)


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_empty_table(corpus, tokenizers, name, stage):
    docs = corpus([])
    assert stage(docs.sparkSession, docs, "").count() == 0


def test_language_stage(corpus):
    rows = [(i, (ENGLISH if i % 2 else GERMAN).format(i), "en" if i % 2 else "de") for i in range(40)]
    unlabelled = [(50, ENGLISH.format("fifty"), None), (50, ENGLISH.format("fifty"), None), (None, GERMAN.format("x"), None)]
    docs = corpus(rows + unlabelled + [(60, None, "en"), (61, "", None), (62, "123 !?", "de")])
    assert result(pipeline.keep_known_languages, docs) == sorted([r[:2] for r in rows + unlabelled], key=str)


def test_copies_stage(corpus):
    docs = corpus([(1, "Same", None), (2, "same", None), (2, "same", None), (3, "other", None), (4, None, None),
                   (5, "", None), (None, "SAME", None), (None, "alone", None)])
    assert result(pipeline.drop_copies, docs) == sorted([(2, "same"), (3, "other"), (5, ""), (None, "alone")], key=str)


def test_near_copies_stage(corpus):
    long = " ".join(f"word{i}" for i in range(3000))
    docs = corpus([(3, long, None), (2, long + " more", None), (7, GERMAN, None), (8, None, None), (9, "", None), (None, long, None)])
    assert result(pipeline.drop_near_copies, docs) == sorted([(2, long + " more"), (7, GERMAN), (8, None), (None, long)], key=str)


def test_passages_stage(corpus):
    passage = " ".join(f"word{i}" for i in range(60))
    docs = corpus([(1, f"first {passage} end", None), (2, f"second {passage} end", None), (3, "short", None), (None, passage, None)])
    got = dict(result(pipeline.remove_passages, docs))
    assert {k: v.split() for k, v in got.items()} == {
        1: f"first {passage} end".split(), 2: ["second"], 3: ["short"], None: passage.split()}


def test_packing_stage(corpus, tokenizers):
    docs = corpus([(1, "one two three", None), (2, None, None), (2, None, None), (3, "word " * 3000, None), (None, "x", None)])
    pieces = pipeline.pack(docs.sparkSession, docs, "").collect()
    assert {p["doc_id"] for p in pieces} == {1, 2, 3, None}
    assert max(p["offset"] + p["length"] for p in pieces) <= 1024
