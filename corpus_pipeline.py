"""Preparing a corpus for training: from raw documents to packed sequences.

Each stage takes (spark, docs, root), the stage before having kept `docs`, and
returns what goes on. All but the last return documents with their columns,
also those whose names the stage uses itself. `docs` must be read from files.

A null text counts as empty: the first stage drops both, and later ones treat
them as equal. Repeated rows are copies, of which one stays; only rows without a
doc_id are never near copies. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm import exact_dedup, language_id, near_duplicates, packing, repeated_passages
from ledgermatch.llm.jobs import documents, tokenizer_file
from ledgermatch.llm.tasks import written


def set_aside(docs: DataFrame, *names: str) -> tuple[DataFrame, list[Column]]:
    """`docs` with its columns of these names under free ones, and the columns
    that give it back as it was."""
    taken = {c.lower() for c in docs.columns} | set(names)
    free = {}
    for name in taken & set(names):
        free[name] = name
        while free[name] in taken:
            free[name] = f"_{free[name]}"
        taken.add(free[name])
    back = [F.col(free.get(c.lower(), c)).alias(c) for c in docs.columns]
    return docs.withColumnsRenamed(free), back


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents without letters and those that fit two languages alike."""
    own, back = set_aside(docs, "language")
    found = language_id.predict(own, language_id.fit(docs))
    return found.filter(language_id.accepted(F.col("language"))).select(*back)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents with equal texts, the one with the largest doc_id stays."""
    own, back = set_aside(docs, "locator")
    placed = exact_dedup.located(own)
    kept = exact_dedup.deduplicate(placed).filter("kept").select("locator")
    return placed.join(kept, "locator", "left_semi").select(*back)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest doc_id
    stays."""
    groups = near_duplicates.near_duplicates(docs)
    kept = groups.filter("doc_id = component_id or doc_id is null").select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")


def remove_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts passages that a document with a smaller doc_id has."""
    own, back = set_aside(docs, "n_words", "n_removed")
    left = repeated_passages.remove_repeats(own)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*back)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents in sequences of at most 1,024."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_copies),
    ("near-duplicates", drop_near_copies),
    ("repeated passages", remove_passages),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of `root`, each written before the next."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
