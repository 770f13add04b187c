"""Language identification by error-correcting output codes.

Every language gets a codeword. For each bit a binary classifier over hashed
letter n-grams tells the languages that have the bit from those that lack it.
The bits of a text are decoded to the codeword with the least weighted loss,
and a text that lies about as near to another codeword is flagged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.tasks import map_columns, share

BUCKETS = 1 << 15
STEP = 1 << 16  # n-grams of a text that are weighed at once
UNKNOWN = "und"
# Separators, digits and punctuation all count as a space.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def grams(text: str) -> np.ndarray:
    """Buckets of the text's n-grams of two, three and four bytes."""
    data = b" ".join(text.lower().encode().translate(LETTERS).split())
    b = np.frombuffer(b" " + data + b" ", np.uint8).astype(np.uint32)
    two = b[:-1] * np.uint32(0x01000193) ^ b[1:]
    three = two[:-1] * np.uint32(0x01000193) ^ b[2:]
    four = three[:-1] * np.uint32(0x01000193) ^ b[3:]
    found = np.concatenate([two, three, four]) * np.uint32(0x9E3779B1)
    return found >> np.uint32(32 - 15)


def codewords(n: int) -> np.ndarray:
    """A codeword of -1 and 1 for each of n languages.

    Up to seven languages get every way to split them in two, which sets any
    two codewords apart in over half of their bits; more languages get rows of
    a Hadamard matrix, which differ in half of theirs.
    """
    if n <= 7:
        splits = np.arange(1 << max(n - 1, 0))
        code = 1 - 2 * (splits >> np.arange(n)[:, None] & 1)
        return code[:, 1:] if n > 1 else code
    rows = np.ones((1, 1), int)
    while len(rows) <= n:
        rows = np.block([[rows, rows], [rows, -rows]])
    code = rows[1:n + 1]
    return code[:, np.abs(code.sum(axis=0)) < n]


@dataclass
class LanguageCodes:
    """Languages with their codewords, and the bits' classifiers."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray  # buckets x bits
    reach: np.ndarray  # of each bit, the mean margin of texts that it fits

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its share of the decoding weight, and whether another
        codeword lies about as near."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        found = grams(text)
        # In steps, so that a long text takes little more memory than itself.
        total = sum(self.weights[found[at:at + STEP]].sum(axis=0) for at in range(0, len(found), STEP))
        bits = total / len(found) / self.reach
        # Bits whose classifiers tell languages well apart weigh more.
        loss = (np.exp(-np.clip(self.code * bits, -4, 4)) * self.reach).sum(axis=1) / self.reach.sum()
        share = np.exp(-4 * (loss - loss.min()))
        share /= share.sum()
        first, *others = np.argsort(-share, kind="stable")
        near = bool(others) and share[others[0]] > 0.8 * share[first]
        return self.languages[first], float(share[first]), near


def fit(docs: DataFrame) -> LanguageCodes:
    """Learn from all rows of `docs` (text, lang) that have both.

    Tasks count the n-grams of each language they see; only these counts, a
    fixed number for each language, are added up and reach the driver. Without
    any labelled row there are no languages, and every text is `und`.
    """
    def count(batches: Iterator[list]) -> Iterator[list]:
        seen: dict[str, np.ndarray] = {}
        for columns in batches:
            for text, lang in zip(*(column.to_pylist() for column in columns)):
                if any(map(str.isalpha, text)):
                    total = seen.setdefault(lang, np.zeros(BUCKETS, np.int64))
                    total += np.bincount(grams(text), minlength=BUCKETS)
        for lang, total in seen.items():
            bucket = np.flatnonzero(total)
            yield [[lang] * len(bucket), bucket, total[bucket]]

    labelled = docs.select("text", "lang").filter("text is not null and lang is not null")
    rows = (map_columns(labelled, count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).collect())
    counts: dict[str, np.ndarray] = {}
    for lang, bucket, n in rows:
        counts.setdefault(lang, np.zeros(BUCKETS, np.int64))[bucket] = n
    languages = sorted(counts)
    code = codewords(len(languages))
    if not languages:
        return LanguageCodes([], code, np.zeros((BUCKETS, 1)), np.ones(1))
    share = np.array([(counts[x] + 0.1) / (counts[x].sum() + 0.1 * BUCKETS) for x in languages])
    ones, zeros = (code > 0).astype(float), (code < 0).astype(float)
    mean = lambda side: side.T @ share / np.maximum(side.sum(axis=0), 1)[:, None]
    weights = np.log(mean(ones) + 1e-12) - np.log(mean(zeros) + 1e-12)
    reach = np.maximum((mean(ones) * weights - mean(zeros) * weights).sum(axis=1) / 2, 1e-6)
    return LanguageCodes(languages, code, weights.T.copy(), reach)


def predict(docs: DataFrame, model: LanguageCodes) -> DataFrame:
    """`docs` with a column `language` (lang, score, ambiguous).

    A text that is null or has no letter is `und` with score 0. A column of
    that name is replaced.
    """
    shared = share(docs.sparkSession, model)

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def language(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts],
                            columns=["lang", "score", "ambiguous"])

    return docs.withColumn("language", language(F.col("text")))


def accepted(language: Column) -> Column:
    """False where no language was found, or two fit about as well."""
    return (language["lang"] != UNKNOWN) & ~language["ambiguous"]
