"""Streaming and landing jobs run over a lake folder.

Each job streams a feed of the folder through to its end (available-now
trigger) into a working folder, then returns what the stream converged to.
``work`` defaults to a fresh folder under the session's shared checkpoint
location; with one of an earlier run, only new files are read. Pointing
the same functions of :mod:`ledgermatch.streaming` at a live landing
folder and a fixed working folder gives the continuously running form;
restarts resume from the checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.plans.common import resolve_today
from ledgermatch.session import shared_dir
from ledgermatch.sources import ingest
from ledgermatch.sources.tables import Lake
from ledgermatch.streaming import audit as s_audit
from ledgermatch.streaming import lots as s_lots
from ledgermatch.streaming import reports as s_reports


def _table_source(root: str, name: str):
    """A lake table as a stream's source, be it one file or a folder of parts.

    Only as a pattern can the path of a single file be streamed.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def streaming_lot_ingest(spark: SparkSession, root: str,
                         lateness_hours: int = 72, work: str | None = None) -> DataFrame:
    """Stream custodian lots into the snapshot table, late ones aside."""
    work = work or shared_dir(spark, "lot-ingest")
    s_lots.ingest_lots(spark, _table_source(root, "custodian_lots"),
                       f"{work}/snapshots", f"{work}/late", f"{work}/checkpoints",
                       lateness_hours)
    return s_lots.ingested_lots(spark, f"{work}/snapshots", f"{work}/late")


def streaming_position_totals(spark: SparkSession, root: str,
                              work: str | None = None) -> DataFrame:
    """Running custodian totals per snapshot date, account and security."""
    work = work or shared_dir(spark, "position-totals")
    s_lots.stream_position_totals(spark, _table_source(root, "custodian_lots"),
                                  f"{work}/partials", f"{work}/checkpoint")
    return s_lots.current_totals(spark, f"{work}/partials")


def streaming_break_monitor(spark: SparkSession, root: str,
                            work: str | None = None) -> DataFrame:
    """Live positions and breaks per snapshot date as lots stream in."""
    lake = Lake(spark, root)
    work = work or shared_dir(spark, "break-monitor")
    s_lots.stream_break_monitor(spark, _table_source(root, "custodian_lots"),
                                lake.book_positions, lake.securities,
                                f"{work}/landed", f"{work}/counts",
                                f"{work}/checkpoint")
    return s_lots.monitor_counts(spark, f"{work}/counts")


def streaming_mapped_audit(spark: SparkSession, root: str,
                           work: str | None = None) -> DataFrame:
    """Orphan check as mapped and custodian transactions stream in."""
    work = work or shared_dir(spark, "mapped-audit")
    s_audit.land_transactions(spark, _table_source(root, "mapped_txns"),
                              _table_source(root, "custodian_txns"),
                              f"{work}/mapped", f"{work}/custodian",
                              f"{work}/checkpoints")
    return s_audit.current_orphans(spark, f"{work}/mapped", f"{work}/custodian")


def streaming_calc_responses(spark: SparkSession, root: str,
                             work: str | None = None) -> DataFrame:
    """Flattened report rows kept current as calc responses stream in."""
    work = work or shared_dir(spark, "calc-responses")
    s_reports.stream_calc_responses(spark, _table_source(root, "api_responses"),
                                    f"{work}/landed", f"{work}/rows",
                                    f"{work}/checkpoint")
    return s_reports.current_rows(spark, f"{work}/landed", f"{work}/rows")


def daily_feed_ingest(spark: SparkSession, root: str, date=None,
                      target: str | None = None) -> DataFrame:
    """Land one date's custodian drop into date-partitioned lake tables.

    ``target`` defaults to a fresh folder under the shared checkpoint
    location; the returned counts are read back from the landed tables.
    """
    lake = Lake(spark, root)
    date = resolve_today(lake.custodian_lots, date)
    target = target or shared_dir(spark, "custodian-lake")
    drops = {feed: getattr(lake, feed).filter(f"snapshot_date = DATE'{date}'")
             for feed in ingest.CUSTODIAN_FEEDS}
    ingest.land_daily_drop(spark, drops, date, target)
    return ingest.landed_counts(spark, target, date)
