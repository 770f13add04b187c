"""Position reconciliation jobs over a lake folder.

Each job takes a session and the folder holding the feeds; the date
defaults to the latest custodian snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgermatch.operators import positions as pos
from ledgermatch.plans.common import resolve_today
from ledgermatch.session import shared_dir
from ledgermatch.sources.parts import PartedTables
from ledgermatch.sources.tables import Lake


def daily_position_recon(spark: SparkSession, root: str, date=None,
                         cash_alias: str = pos.CUSTODIAN_CASH_ID,
                         tolerances: pos.Tolerances = pos.DEFAULT_TOLERANCES
                         ) -> DataFrame:
    """Full book-versus-custodian reconciliation of one snapshot date."""
    lake = Lake(spark, root)
    date = resolve_today(lake.custodian_lots, date)
    return pos.daily_recon(lake.book_positions, lake.custodian_lots,
                           lake.securities, date, cash_alias, tolerances)


def daily_recon_breaks(spark: SparkSession, root: str, date=None,
                       cash_alias: str = pos.CUSTODIAN_CASH_ID,
                       tolerances: pos.Tolerances = pos.DEFAULT_TOLERANCES
                       ) -> DataFrame:
    """Breaks of one snapshot date: units or market value out of tolerance."""
    return pos.breaks_only(daily_position_recon(spark, root, date, cash_alias,
                                                tolerances))


def recon_tolerance_by_category(spark: SparkSession, root: str, date=None,
                                cash_alias: str = pos.CUSTODIAN_CASH_ID,
                                tolerances: dict[str, pos.Tolerances] = pos.GROUP_TOLERANCES
                                ) -> DataFrame:
    """The daily reconciliation with tolerances for cash, marketable and
    private assets of their own."""
    return pos.flag_by_group(daily_position_recon(spark, root, date, cash_alias), tolerances)


def recon_of_all_days(spark: SparkSession, root: str,
                      cash_alias: str = pos.CUSTODIAN_CASH_ID,
                      tolerances: pos.Tolerances = pos.DEFAULT_TOLERANCES,
                      dates=None) -> DataFrame:
    """The daily reconciliation of every custodian snapshot date."""
    lake = Lake(spark, root)
    return pos.multi_day_recon(lake.book_positions, lake.custodian_lots,
                               lake.securities, cash_alias, tolerances, dates)


def multi_day_position_recon(spark: SparkSession, root: str,
                             cash_alias: str = pos.CUSTODIAN_CASH_ID,
                             tolerances: pos.Tolerances = pos.DEFAULT_TOLERANCES,
                             dates=None, out: str | None = None) -> DataFrame:
    """The daily reconciliation of every date, as a table partitioned by date.

    With ``dates``, only those are reconciled and replaced in ``out``, also if
    they have no rows now; the whole table is returned. ``out`` defaults to a
    fresh shared folder.
    """
    rows = recon_of_all_days(spark, root, cash_alias, tolerances, dates)
    tables = PartedTables(spark, out or shared_dir(spark, "recon-history"))
    return tables.replace("recon", rows, "snapshot_date", dates)


def live_book_positions(spark: SparkSession, root: str) -> DataFrame:
    """The book's live positions of every date, cleaned for reconciliation."""
    return pos.clean_book(Lake(spark, root).book_positions)


def consolidated_custodian_lots(spark: SparkSession, root: str,
                                cash_alias: str = pos.CUSTODIAN_CASH_ID
                                ) -> DataFrame:
    """Custodian lots per date, account, security and price, cash renamed."""
    return pos.consolidate_lots(Lake(spark, root).custodian_lots, cash_alias)


def security_classification(spark: SparkSession, root: str) -> DataFrame:
    """Distinct security master rows with their asset category."""
    return pos.security_classification(Lake(spark, root).securities)


def security_master_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Securities with more than one differing master row."""
    return pos.security_master_conflicts(Lake(spark, root).securities)


def top_break_accounts(spark: SparkSession, root: str, date=None, k: int = 20
                       ) -> DataFrame:
    """The k accounts with the largest total MV difference among breaks.

    Ranking needs a global order; the aggregate per account is small, and
    ``orderBy(...).limit(k)`` plans as a top-k that keeps only k rows per
    task before the final merge.
    """
    breaks = daily_recon_breaks(spark, root, date)
    per_account = (breaks.groupBy("account_id")
                   .agg(F.count(F.lit(1)).alias("break_rows"),
                        F.coalesce(pos.exact_sum("mv_diff"), F.lit(0.0)).alias("mv_diff_total")))
    top = per_account.orderBy(F.col("mv_diff_total").desc(),
                              F.col("account_id").asc_nulls_last()).limit(k)
    rank = Window.orderBy(F.col("mv_diff_total").desc(),
                          F.col("account_id").asc_nulls_last())
    return top.select(F.row_number().over(rank).cast("int").alias("rank"),
                      "account_id", "break_rows", "mv_diff_total")


def recon_audit_sample(spark: SparkSession, root: str, date=None, k: int = 25,
                       seed: int = 7, buckets: int = 64) -> DataFrame:
    """A uniform random sample of up to k reconciliation rows per category.

    Each row gets a seeded pseudo-random key in [0, 1), a hash of the seed
    and the row's own values (numbered, where rows are equal), and the k smallest keys of a category are its
    sample (bottom-k: uniform, without replacement). Hashing the row rather
    than drawing ``rand`` makes the key independent of row order, so a task
    recomputed after a lost executor picks the same rows. A category may
    hold most rows, so the top-k runs in two levels: first per (category,
    bucket of the key), then per category over at most ``k * buckets``
    survivors.
    """
    recon = daily_position_recon(spark, root, date)
    same = Window.partitionBy(*recon.columns).orderBy(F.lit(0))
    recon = recon.withColumn("_copy", F.row_number().over(same))
    digest = F.xxhash64(F.lit(seed), *[F.col(c) for c in recon.columns])
    key = F.shiftrightunsigned(digest, 11).cast("double") / F.lit(float(2 ** 53))
    keyed = recon.withColumn("_r", key).withColumn(
        "_b", F.floor(F.col("_r") * F.lit(buckets)))
    first = Window.partitionBy("category", "_b").orderBy("_r")
    final = Window.partitionBy("category").orderBy("_r")
    picked = (keyed.withColumn("_n", F.row_number().over(first))
              .filter(F.col("_n") <= k)
              .withColumn("_n", F.row_number().over(final))
              .filter(F.col("_n") <= k))
    return picked.select(
        "position_date", "account_id", "security_id", "category",
        "units_book", "units_custodian", "units_diff", "units_reconciled",
        "mv_book", "mv_custodian", "mv_diff", "mv_reconciled",
        "price_book", "price_custodian", "price_diff", "price_reconciled")
