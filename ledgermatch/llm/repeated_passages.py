"""Removing passages that earlier documents have, by relative Lempel-Ziv parsing.

Each document is parsed into factors: stretches of at least 50 words that are
copied from a place in an earlier document. The reference is indexed by its
phrases of 50 words, each with the first document that has it and its place
there. A factor opens at a phrase that the index has and grows word by word for
as long as the place in the reference grows with it. Where it ends, the phrases
across the border are looked up like all others and open factors of their own,
so no repeated phrase is lost between two factors.

Of all phrases only few repeat, so the index is limited in two steps. Each
phrase is first known by the least hash of its short word groups; phrases that
are equal have it in common. Only where another document has that hash too are
the phrases themselves indexed, by two hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.llm.tasks import map_columns, map_rows, written
from ledgermatch.llm.words import SPACE, rolling, runs, span_hashes

PHRASE = 50
GROUP = 20  # words whose hashes stand for a phrase
SALTS = 32


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` consecutive values."""
    block, size = values, 1
    while size * 2 <= width:
        block = np.minimum(block[:-size], block[size:])
        size *= 2
    n = len(values) - width + 1
    return np.minimum(block[:n], block[width - size:width - size + n])


def phrases(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """For each phrase of the text its hash and the least hash of its groups."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    words = span_hashes(data, *runs(~SPACE[data]))
    if len(words) < PHRASE:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    return rolling(words, PHRASE), sliding_min(rolling(words, GROUP), PHRASE - GROUP + 1)


def shared(rows: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    """The rows whose keys more than one doc_id has, with the least of these as
    `source` and further aggregates of all rows with the keys.

    Very common keys are spread: what is known of a key goes back to each of
    the salts that its rows have, so they need not meet in one task.
    """
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)).cast("int"))
    found = (salted.groupBy(*keys)
             .agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"),
                  F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts"), *more)
             .filter("source < last").drop("last")
             .withColumn("salt", F.explode(F.expr(
                 f"filter(sequence(0, {SALTS - 1}), s -> shiftright(salts, s) & 1 = 1)"))))
    return salted.join(found.drop("salts"), [*keys, "salt"]).drop("salt")


def parse(docs: DataFrame) -> DataFrame:
    """The factors of each document: words `start` to `end` (without it) are
    those of the document `source`, which has a smaller doc_id, from its word
    `source_start` on. Factors may overlap. Together they cover each phrase of
    50 words that a document with a smaller doc_id has, and nothing else.

    A doc_id stands for one text; rows without doc_id take no part.
    """
    def marks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, content, text in rows:
            found = phrases(text)[1]
            yield doc_id, content, len(found), np.unique(found).view(np.int64)

    texts = docs.filter("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = written(map_rows(texts.select("doc_id", F.unhex(F.md5("text")), "text"), marks,
                              "doc_id long, content binary, n_phrases int, marks array<long>")
                     .filter("n_phrases > 0"), "phrase-marks")
    # A copy of a whole text is one factor, and adds nothing to the reference.
    copies = (shared(marked.select("doc_id", "content", "n_phrases"), ["content"]).filter("doc_id > source")
              .select("doc_id", F.lit(0).alias("start"), (F.col("n_phrases") + PHRASE - 1).alias("end"),
                      "source", F.lit(0).alias("source_start")).distinct())
    firsts = marked.groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.min_by("marks", "doc_id").alias("marks"))
    wanted = (shared(firsts.select("doc_id", F.explode("marks").alias("mark")), ["mark"])
              .groupBy("doc_id").agg(F.collect_list("mark").alias("marks")))

    def candidates(batches: Iterator[list]) -> Iterator[list]:
        for ids, batch_texts, batch_marks in batches:
            for doc_id, text, own in zip(ids, batch_texts, batch_marks):
                phrase, mark = phrases(text.as_py())
                at = np.flatnonzero(np.isin(mark.view(np.int64), own.values.to_numpy()))
                yield [np.full(len(at), doc_id.as_py()), at.astype(np.int32),
                       phrase[at].view(np.int64), mark[at].view(np.int64)]

    held = written(map_columns(texts.join(wanted, "doc_id").select("doc_id", "text", "marks"), candidates,
                               "doc_id long, start int, phrase long, mark long"), "phrases")
    hits = (shared(held, ["phrase", "mark"], F.min_by("start", "doc_id").alias("source_start"))
            .filter("doc_id > source"))
    # A factor goes on while the next phrase is also the next one of its source.
    in_order = Window.partitionBy("doc_id").orderBy("start", "source_start")
    step = lambda column: F.col(column) - F.lag(column).over(in_order)
    goes_on = (step("source") == 0) & (step("start") <= 1) & (step("start") == step("source_start"))
    factors = (hits.withColumn("opens", F.when(goes_on, 0).otherwise(1))
               .withColumn("factor", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy("doc_id", "factor")
               .agg(F.min("start").alias("start"), (F.max("start") + PHRASE).alias("end"),
                    F.min("source").alias("source"), F.min("source_start").alias("source_start"))
               .drop("factor"))
    return factors.unionByName(copies)


def cut_text(text: str | None, spans: np.ndarray) -> tuple[str, int, int]:
    """The text without the words of the spans (rows of start and end), its
    words before and those removed."""
    raw = (text or "").encode()
    starts, _ = runs(~SPACE[np.frombuffer(raw, np.uint8)])
    n = len(starts)
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, spans[:, 0], 1)
    np.add.at(depth, spans[:, 1], -1)
    kept, at, removed = [], 0, 0
    for first, last in zip(*runs(np.cumsum(depth[:n]) > 0)):
        kept.append(raw[at:starts[first]])
        at, removed = starts[last] if last < n else len(raw), removed + last - first
    return b"".join([*kept, raw[at:]]).decode(), n, int(removed)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """`docs` without the words that lie in a phrase of 50 words which a
    document with a smaller doc_id has, with the new columns n_words and
    n_removed (columns of these names are replaced).

    Phrases are judged on the given texts, not on what is left of them. Words
    are what white space separates, unchanged; a null text has none and
    becomes empty. Repeated rows are treated alike, and rows without doc_id
    keep their text.
    """
    found = written(parse(docs).groupBy("doc_id").agg(
        F.flatten(F.collect_list(F.array("start", "end"))).alias("spans")), "repeats")

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        none = np.zeros(0, np.int32)
        return pd.DataFrame([cut_text(t, (none if s is None else s).reshape(-1, 2)) for t, s in zip(texts, spans)],
                            columns=["text", "n_words", "n_removed"])

    own = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    return (docs.join(found, docs["doc_id"] == found["doc_id"], "left")
            .select(*[docs[c] for c in own], cut(docs["text"], found["spans"]).alias("_cut"))
            .select(*own, "_cut.*"))
