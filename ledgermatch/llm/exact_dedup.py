"""Exact deduplication as a stream over keyed state on disk.

The state holds, for each text digest ever seen, the identifier and the place
of the row that stays and the number of rows. It never expires: run again with
the same work folder, new rows are compared with all earlier ones. Texts of
equal digest are then compared in full, those of earlier runs by reading them
again from their places.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm.tasks import written
from ledgermatch.llm.words import ascii_lower
from ledgermatch.session import shared_dir

# State lives in a store on disk, without room set aside for each partition's logs.
# A partition's store is closed with its task; all would stay open for a minute or
# more otherwise, each with memory beside the heap.
ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
SALTS = 32


def text_digest(text: Column) -> Column:
    return F.sha2(text, 256)


def located(docs: DataFrame) -> DataFrame:
    """`docs`, as read from files, with each row's place: file and row number."""
    return docs.withColumn("locator", F.format_string(
        "%s#%012d", F.col("_metadata.file_path"), F.col("_metadata.row_index")))


def _follow(spark: SparkSession, entries: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Bring the state up to date with the entries; digest, keep, group_size."""
    before = {key: spark.conf.get(key, None) for key in ON_DISK}
    for key, value in ON_DISK.items():
        spark.conf.set(key, value)
    try:
        stream = (spark.readStream.schema(entries.schema).parquet(path)
                  .groupBy("digest")
                  .agg(F.max(F.struct("doc_id", "locator")).alias("keep"), F.count("*").alias("group_size")))
        (stream.writeStream.format("noop").outputMode("update")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True)
         .start().awaitTermination())
        state = spark.read.format("statestore").load(checkpoint)
        return written(state.select("key.digest", F.col("value.max").alias("keep"),
                                    F.col("value.count").alias("group_size")), "digest-state")
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _read_again(entries: DataFrame) -> DataFrame:
    """The entries with their texts, from the files that their locators name."""
    spark = entries.sparkSession
    files = [unquote(row[0]) for row in
             entries.select(F.substring_index("locator", "#", 1)).distinct().toLocalIterator()]
    if not files:
        return entries.withColumn("text", F.lit(""))
    texts = located(spark.read.parquet(*files)).select("locator", ascii_lower(F.col("text")).alias("text"))
    return entries.join(texts, "locator")


def deduplicate(docs: DataFrame, work: str | None = None, digest=text_digest) -> DataFrame:
    """For each row of `docs` (doc_id, text, locator), which row of equal texts
    stays: doc_id, locator, digest, keep_id, keep_locator, group_size, kept.

    Texts are equal if they are the same after lower-casing A-Z; null counts
    as empty. The row with the largest doc_id stays, of repeated rows with that
    id the last by locator; a row without doc_id stays only if none of its
    group has one. `locator` must differ for every row, as `located` makes it.

    work: folder of the state, a new one in the shared folder by default. Given
    one that was used before, new texts also meet those of earlier runs, whose
    files must still be in their places. digest: what texts are compared by
    first.
    """
    spark, lasting = docs.sparkSession, work is not None
    work, run = work or shared_dir(spark, "exact-dedup"), uuid.uuid4().hex
    texts = docs.select("doc_id", "locator", ascii_lower(F.col("text")).alias("text"))
    texts = texts.withColumn("digest", digest(F.col("text")))
    texts.drop("text").write.parquet(f"{work}/entries/run={run}")
    entries = spark.read.parquet(f"{work}/entries")
    state = _follow(spark, entries, f"{work}/entries", f"{work}/checkpoint")
    earlier = entries.filter(F.col("run") != run).drop("run")
    entries = entries.filter(F.col("run") == run).drop("run")

    # The texts of digests that were hit again. Copies are counted in two
    # steps, so a text that was copied very often doesn't fall to one task.
    hit = texts.join(state.filter("group_size > 1").select("digest"), "digest")
    if lasting:
        met = written(earlier.join(entries.select("digest"), "digest", "left_semi"), "digests-met-again")
        hit = hit.unionByName(_read_again(met))
    totals = F.max("keep").alias("keep"), F.sum("group_size").alias("group_size")
    exact = (hit.select("digest", "text", F.struct("doc_id", "locator").alias("keep"),
                        F.lit(1).cast("long").alias("group_size"),
                        F.pmod(F.xxhash64("locator"), F.lit(SALTS)).alias("salt"))
             .repartition("digest", "salt")
             .groupBy("digest", "salt", "text").agg(*totals)
             .groupBy("digest", "text").agg(*totals))
    clashes = written(exact.groupBy("digest").agg(F.count("*").alias("texts")).filter("texts > 1"),
                      "digest-clashes")
    result = entries.join(state, "digest")
    if not clashes.isEmpty():
        apart = (texts.join(clashes.select("digest"), "digest").join(exact, ["digest", "text"])
                 .select(result.columns))
        result = result.join(clashes, "digest", "left_anti").unionByName(apart)
    return result.select(
        "doc_id", "locator", "digest", F.col("keep.doc_id").alias("keep_id"),
        F.col("keep.locator").alias("keep_locator"), "group_size",
        (F.col("locator") == F.col("keep.locator")).alias("kept"))
