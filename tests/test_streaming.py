"""Streaming jobs converge to their batch twins and survive restarts."""

import os

from pyspark.sql import functions as F

from helpers import spark_rows
from ledgermatch.operators import breaks as brk
from ledgermatch.operators import positions as pos
from ledgermatch.operators import transactions as txn
from ledgermatch.plans import streams
from ledgermatch.sources.tables import read_feed
from ledgermatch.streaming import audit as s_audit
from ledgermatch.streaming import lots as s_lots


def _land_in_order(df, folder, order_col, parts):
    """Write a feed as several files in arrival order, as a drop would."""
    (df.repartitionByRange(parts, order_col).sortWithinPartitions(order_col)
     .write.mode("append").parquet(folder))


def test_position_totals_stream_restart(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    lots = read_feed(spark, root, "custodian_lots")
    src = os.path.join(scratch, "src")
    first = lots.filter(F.col("snapshot_date") < "2026-02-20")
    _land_in_order(first, src, "loaded_at", 4)
    deltas, ck = os.path.join(scratch, "deltas"), os.path.join(scratch, "ck")
    s_lots.stream_position_totals(spark, src, deltas, ck, max_files_per_trigger=1)
    assert spark_rows(s_lots.current_totals(spark, deltas)) == spark_rows(
        brk.position_totals(first))
    # More files land, including late rows of earlier dates; restart.
    _land_in_order(lots.filter(F.col("snapshot_date") >= "2026-02-20"), src, "loaded_at", 3)
    s_lots.stream_position_totals(spark, src, deltas, ck, max_files_per_trigger=2)
    s_lots.stream_position_totals(spark, src, deltas, ck)
    assert spark_rows(s_lots.current_totals(spark, deltas)) == spark_rows(
        brk.position_totals(lots))


def test_lot_ingest_routes_every_row_once(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    lots = read_feed(spark, root, "custodian_lots")
    src = os.path.join(scratch, "src")
    _land_in_order(lots, src, "loaded_at", 5)
    snap, late, ck = (os.path.join(scratch, n) for n in ("snap", "late", "ck"))
    s_lots.ingest_lots(spark, src, snap, late, ck, max_files_per_trigger=2)
    s_lots.ingest_lots(spark, src, snap, late, ck)
    got = s_lots.ingested_lots(spark, snap, late)
    want = lots.withColumn("on_time", s_lots.on_time_flag(72))
    assert spark_rows(got) == spark_rows(want)
    assert got.filter(~F.col("on_time")).count() > 0


def test_break_monitor_matches_daily_recon(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    lots = read_feed(spark, root, "custodian_lots")
    book = read_feed(spark, root, "book_positions")
    master = read_feed(spark, root, "securities")
    src = os.path.join(scratch, "src")
    _land_in_order(lots, src, "loaded_at", 3)
    landed, counts, ck = (os.path.join(scratch, n) for n in ("landed", "counts", "ck"))
    s_lots.stream_break_monitor(spark, src, book, master, landed, counts, ck,
                                max_files_per_trigger=1)
    got = {r.snapshot_date: (r.positions, r.breaks)
           for r in s_lots.monitor_counts(spark, counts).collect()}
    recon = pos.multi_day_recon(book, lots, master)
    want = {r.snapshot_date: (r.positions, r.breaks) for r in recon.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_if(~(F.col("units_reconciled") & F.col("mv_reconciled"))).alias("breaks")
    ).collect()}
    assert got == want


def test_mapped_audit_settles_when_sources_arrive_late(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    mapped = read_feed(spark, root, "mapped_txns")
    cust = read_feed(spark, root, "custodian_txns")
    msrc, csrc = os.path.join(scratch, "m"), os.path.join(scratch, "c")
    _land_in_order(mapped, msrc, "mapped_at", 2)
    _land_in_order(cust.filter(F.col("snapshot_date") < "2026-02-10"), csrc, "snapshot_date", 2)
    mt, ct, ck = (os.path.join(scratch, n) for n in ("mt", "ct", "ck"))
    s_audit.land_transactions(spark, msrc, csrc, mt, ct, ck)
    early = s_audit.current_orphans(spark, mt, ct).count()
    _land_in_order(cust.filter(F.col("snapshot_date") >= "2026-02-10"), csrc, "snapshot_date", 2)
    s_audit.land_transactions(spark, msrc, csrc, mt, ct, ck)
    final = s_audit.current_orphans(spark, mt, ct)
    assert spark_rows(final) == spark_rows(txn.orphan_transactions(mapped, cust))
    assert early >= final.count()


def test_lots_without_times_are_late_not_lost(spark, data_dir, scratch):
    lots = read_feed(spark, os.path.join(data_dir, "sf0.001"), "custodian_lots").limit(10).withColumn("n", F.monotonically_increasing_id())
    lots = lots.withColumns({"loaded_at": F.when(F.col("n") % 4 != 0, F.col("loaded_at")),
                             "snapshot_date": F.when(F.col("n") % 5 != 1, F.col("snapshot_date"))}).drop("n")
    lots.write.parquet(os.path.join(scratch, "custodian_lots.parquet"))
    found = streams.streaming_lot_ingest(spark, scratch)
    assert spark_rows(found.drop("on_time")) == spark_rows(spark.read.parquet(os.path.join(scratch, "custodian_lots.parquet")))
    assert found.filter("on_time AND (loaded_at IS NULL OR snapshot_date IS NULL)").isEmpty()
