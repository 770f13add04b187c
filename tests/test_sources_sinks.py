"""File sources and sinks round-trip through fresh folders."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from ledgermatch.plans import recon
from ledgermatch.sources import ingest, sinks
from ledgermatch.sources.schemas import FEEDS, SECURITIES
from ledgermatch.sources.tables import read_feed


def _write_csv(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_write_report_sorts_nulls_last_and_skips_empty(spark, scratch):
    df = spark.createDataFrame([("b", 2), (None, 1), ("a", 3)], "k string, v int")
    out = os.path.join(scratch, "report")
    assert sinks.write_report(df, out, order_by=("k",))
    back = spark.read.option("header", True).csv(out).collect()
    assert [r.k for r in back] == ["a", "b", None]
    assert not sinks.write_report(df.limit(0), os.path.join(scratch, "empty"), skip_empty=True)
    assert not os.path.exists(os.path.join(scratch, "empty"))


def test_partitioned_rerun_replaces_only_its_date(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    lots = read_feed(spark, root, "custodian_lots")
    dates = sorted(r[0] for r in lots.select("snapshot_date").distinct().collect())[:2]
    target = os.path.join(scratch, "lake")
    for d in dates:
        drop = {"custodian_lots": lots.filter(F.col("snapshot_date") == d)}
        ingest.land_daily_drop(spark, drop, d, target)
    # Rerun the first date: its partition is replaced, the second is untouched.
    counts = ingest.land_daily_drop(
        spark, {"custodian_lots": lots.filter(F.col("snapshot_date") == dates[0])},
        dates[0], target).collect()
    landed = ingest.landed_feed(spark, target, "custodian_lots")
    for d in dates:
        assert landed.filter(F.col("snapshot_date") == d).count() == \
            lots.filter(F.col("snapshot_date") == d).count()
    assert counts[0].row_count == lots.filter(F.col("snapshot_date") == dates[0]).count()
    # An empty drop lands nothing and leaves the table as it was.
    empty = ingest.land_daily_drop(
        spark, {"custodian_lots": lots.limit(0)}, dt.date(2030, 1, 1), target).collect()
    assert empty[0].row_count == 0
    assert spark_rows(ingest.landed_feed(spark, target, "custodian_lots")) == spark_rows(landed)


def test_feeds_of_a_date_land_together(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    feeds = {f: read_feed(spark, root, f) for f in ingest.CUSTODIAN_FEEDS}
    day = feeds["custodian_lots"].agg(F.max("snapshot_date")).first()[0]
    drop = {f: df.filter(F.col("snapshot_date") == day) for f, df in feeds.items()}
    before = ingest.land_daily_drop(spark, drop, day, scratch).collect()
    broken = {"custodian_lots": drop["custodian_lots"].limit(1),
              "custodian_txns": drop["custodian_txns"].withColumn("currency", F.raise_error(F.lit("cut off")))}
    with pytest.raises(Exception, match="cut off"):
        ingest.land_daily_drop(spark, broken, day, scratch)
    assert ingest.landed_counts(spark, scratch, day).collect() == before
    files = ingest.landed_feed(spark, scratch, "custodian_lots", [day]).inputFiles()
    assert files and all(str(day) in f for f in files)
    assert ingest.landed_feed(spark, scratch, "custodian_lots", ["2001-01-01"]).inputFiles() == []


def test_write_per_entity(spark, data_dir, scratch):
    nav = read_feed(spark, os.path.join(data_dir, "sf0.001"), "nav_series").filter(
        "environment = 'production' AND level = 'account'").distinct()
    written = sinks.write_per_entity(nav, scratch)
    assert spark_rows(written) == spark_rows(nav)
    assert len(written.inputFiles()) <= sinks.ENTITY_BUCKETS
    for entity in sorted({r[0] for r in nav.select("entity_id").distinct().collect()})[:3]:
        one = sinks.read_entity(spark, scratch, entity, nav.schema)
        assert len(one.inputFiles()) == 1
        assert [r.period_end for r in one.collect()] == [
            r.period_end for r in nav.filter(F.col("entity_id") == entity).sort("period_end").collect()]


def test_recon_history_replaces_only_given_dates(spark, data_dir, scratch):
    root, out = os.path.join(data_dir, "sf0.001"), os.path.join(scratch, "history")
    first, second = [r[0] for r in read_feed(spark, root, "custodian_lots").select("snapshot_date")
                     .distinct().orderBy("snapshot_date").limit(2).collect()]
    before = recon.multi_day_position_recon(spark, root, dates=[first, second], out=out)
    held = before.filter(before.snapshot_date == first).inputFiles()
    after = recon.multi_day_position_recon(spark, root, dates=[second], out=out)
    assert {r[0] for r in after.select("snapshot_date").distinct().collect()} == {first, second}
    assert set(after.inputFiles()) >= {f for f in held if str(first) in f}
