"""Writers: sorted reports, date-partitioned tables and per-entity exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgermatch.sources.files import glob_paths
from ledgermatch.sources.parts import PartedTables


def order_report(df: DataFrame, keys) -> DataFrame:
    """Ascending order with nulls last (Spark's default puts nulls first)."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def write_report(df: DataFrame, path: str, order_by=(), skip_empty: bool = False,
                 fmt: str = "csv") -> bool:
    """Write a sorted report; returns False when skipped for having no rows.

    A skipped report leaves no file of an earlier run at ``path`` either. Sorting is a range-partitioned sort, so large reports are written in
    parallel as ordered part files.
    """
    if skip_empty and df.isEmpty():
        if glob_paths(df.sparkSession, path):
            # Partitioned, an overwrite without rows puts no file in place of the old ones.
            (df.limit(0).withColumn("none", F.lit(0)).write.mode("overwrite")
             .option("partitionOverwriteMode", "static").partitionBy("none").format(fmt).save(path))
        return False
    out = order_report(df, order_by) if order_by else df
    writer = out.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.options(header=True, escape='"', timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                                ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    writer.format(fmt).save(path)
    return True


def write_partitioned(df: DataFrame, path: str, partition_col: str = "snapshot_date",
                      fmt: str = "parquet") -> None:
    """Write with dynamic partition overwrite: only partitions present in
    ``df`` are replaced, so rerunning one date replaces only that date."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).format(fmt).save(path))


ENTITY_BUCKETS = 32


def entity_bucket(entity: str | Column, buckets: int = ENTITY_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(entity), F.lit(buckets))


def write_per_entity(df: DataFrame, path: str, entity_col: str = "entity_id", order_by=("period_end",),
                     buckets: int = ENTITY_BUCKETS) -> DataFrame:
    """Each entity's rows together and in order, in one file of a bounded number.

    Entities are dealt to buckets by their ID's hash, one file for each, sorted
    by entity. :func:`read_entity` opens only the file of its bucket. The rows
    replace all earlier ones at ``path``; returns them as written.
    """
    rows = df.withColumn("bucket", entity_bucket(entity_col, buckets))
    tables = PartedTables(df.sparkSession, path)
    return tables.replace("entities", rows, "bucket", None, (entity_col, *order_by)).drop("bucket")


def read_entity(spark: SparkSession, path: str, entity, schema: StructType, entity_col: str = "entity_id",
                buckets: int = ENTITY_BUCKETS) -> DataFrame:
    """One entity's rows, in order, as :func:`write_per_entity` left them."""
    bucket = spark.range(1).select(entity_bucket(F.lit(entity), buckets)).first()[0]
    return PartedTables(spark, path).read("entities", schema, [bucket]).filter(F.col(entity_col) == F.lit(entity))
