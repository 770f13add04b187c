"""The operators applied to the tables of a lake folder.

Each job takes (spark, root), reads whole tables, and returns one row for each
document, piece or conversation. What a model learns from is split off by the
crc32 of the document's id, so results on held-out rows can be measured.
"""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm import (
    exact_dedup, language_id, language_model, near_duplicates, packing, repeated_passages,
    shared_shingles, toxicity,
)
from ledgermatch.llm.byte_pieces import BytePieces
from ledgermatch.llm.words import residue
from ledgermatch.sources.tables import table_path


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def score_language_model(spark: SparkSession, root: str) -> DataFrame:
    """How likely a hidden Markov language model finds each document."""
    return language_model.score(documents(spark, root), residue(F.col("doc_id")) == 1)


def encode_byte_pieces(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    pieces = BytePieces(spark, vocabulary or tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = documents(spark, root).select("doc_id", pieces.encode(F.col("text")).alias("ids"))
    return (encoded.withColumn("decoded", pieces.decode(F.col("ids")))
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learned from four fifths of the labelled ones."""
    docs = documents(spark, root)
    held_out = residue(F.col("doc_id")) == 0
    model = language_id.fit(docs.filter(~held_out))
    return language_id.predict(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"), F.col("language.ambiguous").alias("ambiguous"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity, learned from four fifths of the labelled ones."""
    docs, held_out = documents(spark, root), residue(F.col("doc_id")) == 0
    labels = spark.read.parquet(table_path(root, "labels")).filter(~held_out)
    return toxicity.tag(docs, toxicity.fit(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def deduplicate_exactly(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of those with equal texts."""
    found = exact_dedup.deduplicate(exact_dedup.located(documents(spark, root)))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    left = repeated_passages.remove_repeats(documents(spark, root).select("doc_id", "text"))

    @F.pandas_udf("string")
    def words_sha256(texts: pd.Series) -> pd.Series:
        return pd.Series([hashlib.sha256(b" ".join(t.encode().split())).hexdigest() for t in texts], dtype=object)

    # The digest of the words that are left, joined by single spaces.
    return left.select("doc_id", "n_words", "n_removed", words_sha256("text").alias("kept_sha256"))


def pack_sequences(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """All documents' token ids in sequences of at most 1,024."""
    pieces = packing.pack_documents(documents(spark, root), vocabulary or tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def link_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash and the group of near-duplicates it is in."""
    found = near_duplicates.near_duplicates(documents(spark, root))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def link_overlapping_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return shared_shingles.link_overlaps(documents(spark, root))
