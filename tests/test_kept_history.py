"""Histories that are kept between runs equal those built anew."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from ledgermatch.plans import breaks
from ledgermatch.sources.tables import read_feed


@pytest.fixture
def lake(spark, data_dir, scratch):
    """Writes feeds of the smallest folder, changed as asked, to a folder of their own."""
    root = os.path.join(data_dir, "sf0.001")

    def make(name, **changed):
        for feed in ("book_positions", "custodian_lots", "securities", "api_responses", "custodian_txns"):
            rows = read_feed(spark, root, feed)
            changed.get(feed, lambda df: df)(rows).write.parquet(f"{scratch}/{name}/{feed}.parquet")
        return f"{scratch}/{name}"

    return make


def test_ledger_advances_date_by_date(spark, lake, scratch, monkeypatch):
    root, out = lake("all"), f"{scratch}/ledger"
    days = [r[0] for r in read_feed(spark, root, "custodian_lots").select("snapshot_date").distinct()
            .sort("snapshot_date").collect()]
    reconciled, recon = [], breaks.pos.multi_day_recon
    monkeypatch.setattr(breaks.pos, "multi_day_recon", lambda *a: reconciled.append(a[-1]) or recon(*a))
    for n in (3, 4, 5, 6):
        part = lake(f"first-{n}", custodian_lots=lambda df: df.filter(F.col("snapshot_date") <= days[n - 1]))
        kept = breaks.break_ledger(spark, part, out)
        assert spark_rows(kept) == spark_rows(breaks.break_ledger(spark, part))
    assert reconciled[::2] == [days[:3], [days[3]], [days[4]], [days[5]]]
    # An old date comes again without half of its lots, so runs split and join.
    again = lake("again", custodian_lots=lambda df: df.filter(
        (F.col("snapshot_date") <= days[5]) & ((F.col("snapshot_date") != days[1]) | (F.hash("security_id") % 2 == 0))))
    before = spark_rows(breaks.break_ledger(spark, again, out))
    kept = spark_rows(breaks.break_ledger(spark, again, out, dates=[days[1]]))
    assert kept == spark_rows(breaks.break_ledger(spark, again)) != before


def test_ledger_by_hand(spark):
    from ledgermatch.operators import ledger
    # Made-up breaks on four dates: a run that pauses, a null security, one that ends.
    rows = [("2026-01-01", "A", "S", 5.0), ("2026-01-02", "A", "S", None), ("2026-01-06", "A", "S", 1.0),
            ("2026-01-01", "A", None, 2.0), ("2026-01-02", "A", None, 3.0), ("2026-01-05", "A", None, 1.0), ("2026-01-06", "A", None, 1.5)]
    keys = spark.createDataFrame(rows, "d string, account_id string, security_id string, mv_diff double").selectExpr(
        "date(d) snapshot_date", "account_id", "security_id", "mv_diff")
    dates = keys.select("snapshot_date").distinct()
    want = [("A", "S", "2026-01-01", "2026-01-02", "2026-01-05", 2, 0, 5.0, None, 5.0),
            ("A", "S", "2026-01-06", "2026-01-06", None, 1, 1, 1.0, 1.0, 1.0),
            ("A", None, "2026-01-01", "2026-01-06", None, 4, 0, 2.0, 1.5, 3.0)]
    got = ledger.build_runs(keys, dates)
    assert sorted(spark_rows(got.drop("part")), key=str) == sorted(want, key=str)
    days = [r[0] for r in dates.sort("snapshot_date").collect()]
    first = ledger.build_runs(keys.filter(F.col("snapshot_date") < days[-1]), dates.filter(F.col("snapshot_date") < days[-1]))
    last = ledger.advance_runs(first.filter("part = 'latest'"), keys.filter(F.col("snapshot_date") == days[-1]), days[-1], days[-2])
    assert sorted(spark_rows(last.drop("part")), key=str) == sorted(want, key=str)
