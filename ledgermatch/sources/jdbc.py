"""Reading whole tables from an outside database into the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_jdbc(spark: SparkSession, url: str, table: str,
              partition_column: str | None = None, num_partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """Read a whole database table.

    With a numeric ``partition_column`` the read is split into
    ``num_partitions`` range queries over its min..max, so a large table is
    read in parallel rather than by one task.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        bounds = (spark.read.format("jdbc").option("url", url)
                  .options(**(properties or {}))
                  .option("query", f"SELECT MIN({partition_column}) AS lo, "
                          f"MAX({partition_column}) AS hi FROM {table}")
                  .load().first())
        lo, hi = bounds[0], bounds[1]
        if lo is not None and hi is not None:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", int(lo)).option("upperBound", int(hi) + 1)
                      .option("numPartitions", num_partitions))
    return reader.load()


def land_table(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Write an extracted table into the lake; returns the rows written."""
    df.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path).select(F.count(F.lit(1))).first()[0]
