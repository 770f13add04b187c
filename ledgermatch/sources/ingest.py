"""Landing custodian drops into date-partitioned lake tables."""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgermatch.functions import as_date, path_date
from ledgermatch.sources.files import glob_paths, union_by_name
from ledgermatch.sources.parts import PartedTables
from ledgermatch.sources.schemas import FEEDS
from ledgermatch.sources.sinks import write_partitioned

COUNTS = "feed string, snapshot_date date, row_count bigint"
CUSTODIAN_FEEDS = ("custodian_lots", "custodian_txns")

# The custodian's file of each feed, and the feed's columns by its headers.
CUSTODIAN_FILES = {
    "custodian_txns": ("Transaction.csv", {
        "TransactionGUID": "transaction_guid", "AccountCode": "account_code",
        "SecurityID1": "security_id1", "TransactionCode": "transaction_code",
        "TradeDate": "trade_date", "SettleDate": "settle_date", "Quantity": "quantity",
        "Amount": "amount", "Currency": "currency", "Description": "description"}),
    "custodian_lots": ("Position.csv", {
        "PositionDate": "position_date", "AccountCode": "account_code",
        "SecurityID": "security_id", "Current": "current", "Price": "price",
        "MV_Local": "mv_local", "LoadedAt": "loaded_at"}),
}


def read_csv_drop(spark: SparkSession, drop: str, feed: str, folder: str = "*") -> DataFrame:
    """One feed from the dated folders (``YYYYMMDD``) of a raw CSV drop.

    Fields go by their headers, whose order may differ between folders, and
    files with equal headers are read together. Headers the feed doesn't know
    are left out; a needed one that is missing fails the job, as do malformed
    records. Empty text and NaN become null, all other text stays exact. Texts
    may hold line breaks, so a file is read by one task. ``folder`` limits the
    read to one date's folder.
    """
    file, names = CUSTODIAN_FILES[feed]
    types = {f.name: f.dataType for f in FEEDS[feed]}
    reader = spark.read.options(header=True, multiLine=True, lineSep="\n", escape='"',
                                nullValue="", emptyValue="", enforceSchema=False, mode="FAILFAST")
    headers = spark.read.options(header=True, escape='"')
    layouts = defaultdict(list)
    for path in glob_paths(spark, f"{drop.rstrip('/')}/{folder}/{file}"):
        header = tuple(headers.csv(path).columns)
        if missing := sorted(set(names) - set(header)):
            raise ValueError(f"{path} has no column {', '.join(missing)}")
        layouts[header].append(path)
    if not layouts:
        raise FileNotFoundError(f"no {file} in {drop}")
    date = path_date(F.col("_metadata.file_path"), rf"/(\d{{8}})/{re.escape(file)}").alias("snapshot_date")

    def typed(header: str) -> F.Column:
        value = F.col(f"`{header}`")
        if types[names[header]].typeName() == "double":
            value = F.when(~F.isnan(value), value)
        return value.alias(names[header])

    return union_by_name(*[
        reader.schema(StructType([StructField(h, types.get(names.get(h), StringType())) for h in header]))
        .csv(paths).select(date, *map(typed, names)) for header, paths in layouts.items()])


def land_csv_drop(spark: SparkSession, drop: str, target_root: str, folder: str = "*") -> None:
    """Land both custodian feeds of a raw CSV drop, partitioned by folder date.

    Landing a date's folder again replaces only that date.
    """
    feeds = {feed: read_csv_drop(spark, drop, feed, folder) for feed in CUSTODIAN_FILES}
    for feed, rows in feeds.items():
        write_partitioned(rows, f"{target_root.rstrip('/')}/{feed}")


def land_daily_drop(spark: SparkSession, drops: dict[str, DataFrame], date,
                    target_root: str) -> DataFrame:
    """Land each feed's rows of one date, stamped with that date.

    All feeds are written first and then take the place of that date's earlier
    rows at once: a run that stops between two feeds changes nothing, and one
    repeated replaces only its date. A feed without rows for the date leaves
    its table unchanged. Returns the rows landed per feed.
    """
    day, tables = as_date(date), PartedTables(spark, target_root)
    changes = [tables.stage(feed, df.select(*[
        (F.lit(day) if f.name == "snapshot_date" else F.col(f.name)).cast(f.dataType).alias(f.name)
        for f in FEEDS[feed].fields]), "snapshot_date") for feed, df in drops.items()]
    tables.commit(*changes)
    return spark.createDataFrame([(c.name, day, c.rows.count()) for c in changes], COUNTS)


def landed_feed(spark: SparkSession, target_root: str, feed: str, dates=None) -> DataFrame:
    """A landed feed's rows, of all dates or of some; files of others stay shut."""
    return PartedTables(spark, target_root).read(feed, FEEDS[feed], dates)


def landed_counts(spark: SparkSession, target_root: str, date,
                  feeds=CUSTODIAN_FEEDS) -> DataFrame:
    """Rows landed for one date, read back from the landed tables."""
    day = as_date(date)
    return spark.createDataFrame(
        [(feed, day, landed_feed(spark, target_root, feed, [day]).count()) for feed in feeds], COUNTS)
