"""Streaming custodian position ingestion, running totals and break counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from ledgermatch.functions import utc_midnight
from ledgermatch.operators import positions as pos
from ledgermatch.sources.schemas import CUSTODIAN_LOTS
from ledgermatch.streaming.common import batch_folder, file_stream, run_to_end

LOT_COLUMNS = [f.name for f in CUSTODIAN_LOTS.fields]
TOTAL_KEYS = ("snapshot_date", "account_code", "security_id")


def on_time_flag(lateness_hours: int = 72) -> F.Column:
    """A lot is on time when it arrives within the allowed lateness after
    the start (00:00 UTC) of its snapshot date. A lot whose arrival or snapshot
    date isn't known is not."""
    limit = (utc_midnight("snapshot_date")
             + F.make_interval(hours=F.lit(lateness_hours)))
    return F.coalesce(F.col("loaded_at") <= limit, F.lit(False))


def ingest_lots(spark: SparkSession, source, snapshot_table: str,
                late_table: str, checkpoint: str, lateness_hours: int = 72,
                max_files_per_trigger: int | None = None) -> None:
    """Route arriving lots: on-time rows to the snapshot table (partitioned
    by snapshot date), later ones to the late table. Both are file sinks,
    so each input row lands exactly once across restarts."""
    lots = file_stream(spark, source, CUSTODIAN_LOTS, max_files_per_trigger)
    flagged = lots.withColumn("on_time", on_time_flag(lateness_hours))
    q1 = (flagged.filter(F.col("on_time")).writeStream.format("parquet")
          .partitionBy("snapshot_date")
          .option("checkpointLocation", f"{checkpoint}/on_time")
          .trigger(availableNow=True).start(snapshot_table))
    q2 = (flagged.filter(~F.col("on_time")).writeStream.format("parquet")
          .option("checkpointLocation", f"{checkpoint}/late")
          .trigger(availableNow=True).start(late_table))
    run_to_end(q1)
    run_to_end(q2)


def ingested_lots(spark: SparkSession, snapshot_table: str, late_table: str
                  ) -> DataFrame:
    """Everything ingested so far, with its on-time flag."""
    schema = StructType(CUSTODIAN_LOTS.fields + [StructField("on_time", BooleanType())])
    on = spark.read.schema(schema).parquet(snapshot_table)
    late = spark.read.schema(schema).parquet(late_table)
    return on.select(*LOT_COLUMNS, "on_time").unionByName(
        late.select(*LOT_COLUMNS, "on_time"))


def _partial_totals(batch: DataFrame) -> DataFrame:
    dec = "decimal(38,10)"
    return batch.groupBy(*TOTAL_KEYS).agg(
        F.sum(F.col("current").cast(dec)).alias("units"),
        F.sum(F.col("mv_local").cast(dec)).alias("mv"))


def stream_position_totals(spark: SparkSession, source, deltas: str,
                           checkpoint: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Maintain running totals as per-batch partial sums.

    Each micro-batch is aggregated (exact decimal sums) and written to its
    own batch folder; totals are the sum of all partials, so a late lot
    updates its own date whenever it arrives and a replayed batch replaces
    its partial instead of counting twice.
    """
    lots = file_stream(spark, source, CUSTODIAN_LOTS, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        _partial_totals(batch).write.mode("overwrite").parquet(
            batch_folder(deltas, batch_id))

    q = (lots.writeStream.foreachBatch(write)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_end(q)


def current_totals(spark: SparkSession, deltas: str) -> DataFrame:
    """Totals per snapshot date, account and security from the partials."""
    parts = spark.read.parquet(deltas)
    return parts.groupBy(*TOTAL_KEYS).agg(
        F.coalesce(F.sum("units").cast("double"), F.lit(0.0)).alias("units"),
        F.coalesce(F.sum("mv").cast("double"), F.lit(0.0)).alias("mv"))


def stream_break_monitor(spark: SparkSession, source, book: DataFrame,
                         securities: DataFrame, landed: str, counts: str,
                         checkpoint: str,
                         cash_alias: str = pos.CUSTODIAN_CASH_ID,
                         tolerances: pos.Tolerances = pos.DEFAULT_TOLERANCES,
                         max_files_per_trigger: int | None = None) -> None:
    """Position and break counts per snapshot date as lots stream in.

    Each micro-batch lands its raw rows (in a batch folder), then the
    reconciliation is recomputed for just the snapshot dates the batch
    touched, over everything landed for them, and those dates' counts are
    replaced (dynamic partition overwrite).
    """
    lots = file_stream(spark, source, CUSTODIAN_LOTS, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        (batch.write.mode("overwrite").partitionBy("snapshot_date")
         .parquet(batch_folder(landed, batch_id)))
        touched = [r[0] for r in batch.select("snapshot_date").distinct().collect()]
        batch.unpersist()
        if not touched:
            return
        all_lots = spark.read.schema(CUSTODIAN_LOTS).parquet(landed)
        recon = pos.multi_day_recon(book, all_lots, securities, cash_alias,
                                    tolerances, dates=touched)
        per_date = recon.groupBy("snapshot_date").agg(
            F.count(F.lit(1)).alias("positions"),
            F.count_if(~(F.col("units_reconciled") & F.col("mv_reconciled")))
            .alias("breaks"))
        dates = spark.createDataFrame([(d,) for d in touched], "snapshot_date date")
        per_date = dates.join(per_date, "snapshot_date", "left").select(
            "snapshot_date",
            F.coalesce("positions", F.lit(0)).cast("long").alias("positions"),
            F.coalesce("breaks", F.lit(0)).cast("long").alias("breaks"))
        (per_date.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot_date").parquet(counts))

    q = (lots.writeStream.foreachBatch(write)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_end(q)


def monitor_counts(spark: SparkSession, counts: str) -> DataFrame:
    return spark.read.parquet(counts).select("snapshot_date", "positions", "breaks")
