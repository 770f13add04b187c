"""Flattening calculation responses as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.operators import reports as rep
from ledgermatch.sources.schemas import API_RESPONSES
from ledgermatch.streaming.common import batch_folder, file_stream, run_to_end


def stream_calc_responses(spark: SparkSession, source, landed: str,
                          rows: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Flatten successful responses as they arrive, each once.

    Each micro-batch lands its responses and the flattened rows of its own
    successful calcs, in folders of its number, which a replayed batch
    overwrites. Rows carry their response_id, so a newer response, even one
    without rows, replaces an older one when the rows are read.
    """
    responses = file_stream(spark, source, API_RESPONSES, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = batch_folder(landed, batch_id)
        batch.write.mode("overwrite").parquet(folder)
        arrived = spark.read.schema(API_RESPONSES).parquet(folder)
        flat = rep.flatten_latest(rep.successful_calcs(arrived))
        flat.write.mode("overwrite").parquet(batch_folder(rows, batch_id))

    q = (responses.writeStream.foreachBatch(write)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_end(q)


def current_rows(spark: SparkSession, landed: str, rows: str) -> DataFrame:
    """Rows of each listed entity's latest success, as of everything landed."""
    responses = spark.read.schema(API_RESPONSES).parquet(landed)
    latest = rep.latest_successful_calcs(responses).select("response_id")
    flat = spark.read.parquet(rows).join(latest, "response_id", "left_semi")
    return rep.entity_listing(responses).join(flat, "entity_id").select(*rep.NAV_ROW_COLUMNS)
