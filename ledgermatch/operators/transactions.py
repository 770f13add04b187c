"""Custodian and book-mapped transaction audits.

A mapped transaction names its custodian source by ``origin_id``: the
custodian GUID plus a two-character leg suffix. All matching is exact text.
The current state of a GUID is reduced with ``max_by``, which aggregates
partially on each task before the shuffle, so a GUID resent many times
costs no more than one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions import drop_suffix, endswith_not, round_half_even
from ledgermatch.operators.positions import exact_sum

TXN_COLUMNS = ("transaction_guid", "account_code", "security_id1",
               "transaction_code", "trade_date", "settle_date", "quantity",
               "amount", "currency", "description")
MAPPED_COLUMNS = ("origin_id", "transaction_guid", "custodian_account_id",
                  "transaction_type", "trade_date", "amount", "mapped_at")


def with_source_guid(mapped: DataFrame) -> DataFrame:
    """Adds the custodian GUID a mapped row points to (suffix removed)."""
    return mapped.withColumn("transaction_guid", drop_suffix("origin_id", 2))


def audited_mapped_rows(mapped: DataFrame) -> DataFrame:
    """Mapped rows subject to the audit: benchmark accounts are exempt."""
    return with_source_guid(mapped).filter(
        endswith_not("custodian_account_id", "benchmark"))


def orphan_transactions(mapped: DataFrame, custodian: DataFrame) -> DataFrame:
    """Mapped rows whose source GUID is in no custodian folder."""
    guids = custodian.select("transaction_guid").distinct()
    rows = audited_mapped_rows(mapped)
    return rows.join(guids, "transaction_guid", "left_anti").select(*MAPPED_COLUMNS)


def orphan_rate_by_account(mapped: DataFrame, custodian: DataFrame) -> DataFrame:
    """Mapped and orphan row counts per custodian account."""
    guids = (custodian.select("transaction_guid").distinct()
             .withColumn("_known", F.lit(True)))
    rows = audited_mapped_rows(mapped).join(guids, "transaction_guid", "left")
    return (rows.groupBy("custodian_account_id")
            .agg(F.count(F.lit(1)).alias("mapped_rows"),
                 F.count_if(F.col("_known").isNull()).alias("orphan_rows"))
            .withColumn("orphan_share",
                        F.col("orphan_rows") / F.col("mapped_rows")))


def current_transactions(txns: DataFrame) -> DataFrame:
    """Each GUID's row from the latest folder carrying it, with first and
    last folder dates.

    Copies of a GUID within one folder are identical, so the latest row is
    well defined; applying a folder twice or out of order changes nothing.
    """
    payload = F.struct(*[F.col(c) for c in TXN_COLUMNS if c != "transaction_guid"])
    reduced = (txns.groupBy("transaction_guid")
               .agg(F.min("snapshot_date").alias("first_seen"),
                    F.max("snapshot_date").alias("last_seen"),
                    F.max_by(payload, F.col("snapshot_date")).alias("_row")))
    return reduced.select("transaction_guid", "first_seen", "last_seen",
                          *[F.col(f"_row.{c}").alias(c)
                            for c in TXN_COLUMNS if c != "transaction_guid"])


def merge_folder(state: DataFrame, folder: DataFrame) -> DataFrame:
    """Upsert one folder of custodian transactions into a current state.

    ``state`` has the columns of :func:`current_transactions`. The result
    is the same as recomputing the state from all folders, so the merge is
    idempotent and order-independent. If a folder is delivered again with other
    rows, the new ones count.
    """
    as_state = current_transactions(folder).withColumn("_new", F.lit(True))
    both = state.withColumn("_new", F.lit(False)).unionByName(as_state)
    payload = F.struct(*[F.col(c) for c in TXN_COLUMNS if c != "transaction_guid"])
    reduced = (both.groupBy("transaction_guid")
               .agg(F.min("first_seen").alias("first_seen"),
                    F.max("last_seen").alias("last_seen"),
                    F.max_by(payload, F.struct("last_seen", "_new")).alias("_row")))
    return reduced.select("transaction_guid", "first_seen", "last_seen",
                          *[F.col(f"_row.{c}").alias(c)
                            for c in TXN_COLUMNS if c != "transaction_guid"])


def first_folder(txns: DataFrame, column: str = "first_seen") -> Column:
    """The part of the kept table that holds a GUID: its earliest folder."""
    return F.coalesce(txns[column].cast("string"), F.lit("undated"))


def parts_touched(state: DataFrame, folder: DataFrame) -> DataFrame:
    """The parts of the kept table with GUIDs of a new folder, and those that
    the folder's other GUIDs go to.

    Only two columns of the kept table are read, and the folder's GUIDs are the
    small side of the join.
    """
    known = state.select("transaction_guid", first_folder(state).alias("part"))
    sent = folder.select("transaction_guid").distinct()
    resent = known.join(sent, known["transaction_guid"].eqNullSafe(sent["transaction_guid"]), "left_semi")
    return resent.select("part").union(folder.select(first_folder(folder, "snapshot_date"))).distinct()


def restatements(txns: DataFrame) -> DataFrame:
    """GUIDs sent in two or more folders, and whether the amount changed."""
    return (txns.groupBy("transaction_guid")
            .agg(F.count_distinct("snapshot_date").alias("folders"),
                 F.min("snapshot_date").alias("first_seen"),
                 F.max("snapshot_date").alias("last_seen"),
                 F.min_by("amount", "snapshot_date").alias("first_amount"),
                 F.max_by("amount", "snapshot_date").alias("last_amount"))
            .filter(F.col("folders") >= 2)
            .withColumn("amount_changed",
                        ~F.col("first_amount").eqNullSafe(F.col("last_amount"))))


def unmapped_transactions(current: DataFrame, mapped: DataFrame) -> DataFrame:
    """Current custodian transactions that no mapped row points to."""
    named = (with_source_guid(mapped.filter(F.col("origin_id").isNotNull()))
             .select("transaction_guid").distinct())
    return current.join(named, "transaction_guid", "left_anti").select(
        "transaction_guid", "account_code", "transaction_code", "trade_date",
        "amount", "last_seen")


def mapped_values(current: DataFrame, mapped: DataFrame) -> DataFrame:
    """Each current transaction with legs in the book, and whether these carry
    its amount, account and trade date.

    Legs are reduced to one row for each transaction before the join: all of them
    agree with the custodian when their least and greatest values do and none is
    missing.
    """
    def same(leg: str, column: str) -> Column:
        return F.coalesce((F.col(f"{leg}.low") == F.col(column)) & (F.col(f"{leg}.high") == F.col(column))
                          & (F.col(f"{leg}.known") == F.col("legs")), F.lit(False))

    def span(column: str) -> Column:
        return F.struct(F.min(column).alias("low"), F.max(column).alias("high"), F.count(column).alias("known"))

    legs = with_source_guid(mapped.distinct()).groupBy("transaction_guid").agg(
        F.count(F.lit(1)).alias("legs"), exact_sum("amount").alias("book_amount"),
        span("custodian_account_id").alias("_account"), span("trade_date").alias("_date"))
    valued = (current.join(legs, "transaction_guid").withColumnRenamed("amount", "custodian_amount")
              .withColumn("amount_diff", round_half_even(F.col("book_amount") - F.col("custodian_amount"), 2))
              .withColumn("account_agrees", same("_account", "account_code"))
              .withColumn("date_agrees", same("_date", "trade_date")))
    return valued.select(
        "transaction_guid", "account_code", "trade_date", "legs", "custodian_amount", "book_amount",
        "amount_diff", "account_agrees", "date_agrees",
        (F.coalesce(F.col("amount_diff") == 0, F.lit(False)) & F.col("account_agrees")
         & F.col("date_agrees")).alias("reconciled"))


# Transaction codes that add to or take from a position's units.
UNIT_INFLOW_CODES = ("by", "ti")
UNIT_OUTFLOW_CODES = ("sl", "to")
# Those that bring value into an account or take it out, other than by trading.
VALUE_INFLOW_CODES = ("dp", "ti")
VALUE_OUTFLOW_CODES = ("wd", "to")


def activity_by_key(current: DataFrame, since) -> DataFrame:
    """Transaction count, net units and last trade per (account, security).

    Aggregated before any join, so a busy key is reduced on every task.
    """
    signed = (F.when(F.col("transaction_code").isin(*UNIT_INFLOW_CODES), F.col("quantity"))
              .when(F.col("transaction_code").isin(*UNIT_OUTFLOW_CODES), -F.col("quantity"))
              .otherwise(F.lit(0.0)))
    return (current.filter(F.col("last_seen") >= F.lit(since))
            .groupBy("account_code", "security_id1")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.coalesce(F.sum(signed), F.lit(0.0)).alias("net_quantity"),
                 F.max("trade_date").alias("last_trade_date")))
