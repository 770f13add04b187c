"""Continuous orphan check of mapped transactions against custodian ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.operators import transactions as txn
from ledgermatch.sources.schemas import CUSTODIAN_TXNS, MAPPED_TXNS
from ledgermatch.streaming.common import file_stream, run_to_end


def land_transactions(spark: SparkSession, mapped_source,
                      custodian_source, mapped_table: str,
                      custodian_table: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Land both transaction streams through exactly-once file sinks.

    Mapped rows may arrive before their custodian transaction; because the
    orphan check reads both landed tables, such a row stops being an
    orphan as soon as its source lands, however late.
    """
    mapped = file_stream(spark, mapped_source, MAPPED_TXNS, max_files_per_trigger)
    cust = file_stream(spark, custodian_source, CUSTODIAN_TXNS, max_files_per_trigger)
    q1 = (mapped.writeStream.format("parquet")
          .option("checkpointLocation", f"{checkpoint}/mapped")
          .trigger(availableNow=True).start(mapped_table))
    q2 = (cust.writeStream.format("parquet").partitionBy("snapshot_date")
          .option("checkpointLocation", f"{checkpoint}/custodian")
          .trigger(availableNow=True).start(custodian_table))
    run_to_end(q1)
    run_to_end(q2)


def current_orphans(spark: SparkSession, mapped_table: str, custodian_table: str
                    ) -> DataFrame:
    """The orphan report over everything landed so far."""
    mapped = spark.read.schema(MAPPED_TXNS).parquet(mapped_table)
    cust = spark.read.schema(CUSTODIAN_TXNS).parquet(custodian_table)
    return txn.orphan_transactions(mapped, cust)
