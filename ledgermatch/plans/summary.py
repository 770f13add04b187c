"""Break summary jobs: counts per account and category, hierarchy rollups,
what-if tolerances and approximate break statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.operators import positions as pos
from ledgermatch.operators import summary as summ
from ledgermatch.plans.recon import (
    daily_position_recon, daily_recon_breaks, recon_of_all_days,
)
from ledgermatch.sources.tables import Lake

WHATIF_THRESHOLDS = (1.0, 5.0, 10.0, 25.0, 50.0, 100.0, 250.0, 1000.0)


def account_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Account to client to household map; unknown clients show as null."""
    lake = Lake(spark, root)
    return summ.account_hierarchy(lake.accounts, lake.client_households)


def _joined(spark, root, date, mv_threshold=None) -> DataFrame:
    recon = daily_position_recon(spark, root, date)
    if mv_threshold is not None:
        recon = summ.with_mv_threshold(recon, mv_threshold)
    return counts_with_hierarchy(Lake(spark, root), recon)


def counts_with_hierarchy(lake: Lake, recon: DataFrame) -> DataFrame:
    """A day's break counts per account and category, with client and household."""
    hierarchy = summ.account_hierarchy(lake.accounts, lake.client_households)
    return summ.attach_hierarchy(summ.break_grid(summ.summary_categories(recon, lake.securities)), hierarchy)


def recon_summary_grid(spark: SparkSession, root: str, date=None) -> DataFrame:
    """Positions and breaks per account and asset category for one day."""
    recon = daily_position_recon(spark, root, date)
    return summ.break_grid(summ.summary_categories(recon, Lake(spark, root).securities))


def recon_summary_by_account(spark: SparkSession, root: str, date=None
                             ) -> DataFrame:
    """Break counts per fully-resolved account."""
    return summ.rollup_by_account(_joined(spark, root, date))


def recon_summary_by_client(spark: SparkSession, root: str, date=None
                            ) -> DataFrame:
    """Break counts per client and household."""
    return summ.rollup_by_client(_joined(spark, root, date))


def recon_summary_by_household(spark: SparkSession, root: str, date=None
                               ) -> DataFrame:
    """Break counts per household."""
    return summ.rollup_by_household(_joined(spark, root, date))


def recon_summary_household_whatif(spark: SparkSession, root: str, date=None,
                                   threshold: float = 50.0) -> DataFrame:
    """Household break counts under an unrounded what-if MV tolerance."""
    return summ.rollup_by_household(_joined(spark, root, date, threshold))


def household_mv_compare(spark: SparkSession, root: str, date=None) -> DataFrame:
    """Book against custodian market value per household."""
    lake = Lake(spark, root)
    return summ.household_mv(daily_position_recon(spark, root, date),
                             lake.accounts, lake.client_households)


def hierarchy_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose client or household cannot be resolved, and why."""
    lake = Lake(spark, root)
    return summ.hierarchy_gaps(lake.accounts, lake.client_households)


def tolerance_whatif_curve(spark: SparkSession, root: str, date=None,
                           thresholds=WHATIF_THRESHOLDS) -> DataFrame:
    """MV breaks per category at several tolerances, from one aggregate.

    All thresholds are counted in a single pass (one ``count_if`` each) and
    the result is unpivoted, instead of exploding every row per threshold.
    """
    recon = daily_position_recon(spark, root, date)
    gap = F.abs(F.coalesce(F.col("mv_book"), F.lit(0.0))
                - F.coalesce(F.col("mv_custodian"), F.lit(0.0)))
    names = [f"t{i}" for i in range(len(thresholds))]
    wide = recon.groupBy("category").agg(
        F.count(F.lit(1)).alias("positions"),
        *[F.count_if(gap >= F.lit(float(t))).alias(n)
          for n, t in zip(names, thresholds)])
    pairs = F.array(*[F.struct(F.lit(float(t)).alias("threshold"),
                               F.col(n).alias("mv_breaks"))
                      for n, t in zip(names, thresholds)])
    return wide.select("category", "positions", F.inline(pairs)).select(
        "category", "threshold", "positions", "mv_breaks")


def break_mv_diff_quantiles(spark: SparkSession, root: str, date=None,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of break MV diffs per custodian.

    ``percentile_approx`` keeps a mergeable sketch per task, so a custodian
    holding most breaks is summarised without gathering its rows; with
    ``accuracy`` 10000 the rank error is at most n / 10000.
    """
    lake = Lake(spark, root)
    breaks = daily_recon_breaks(spark, root, date).filter(F.col("mv_diff").isNotNull())
    names = lake.accounts.select("account_code", "custodian_name").distinct()
    rows = breaks.join(names, breaks.account_id == names.account_code, "left")
    q = F.percentile_approx("mv_diff", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("custodian_name").agg(
        F.count(F.lit(1)).alias("breaks"), q.alias("_q")).select(
        "custodian_name", "breaks", F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def _history_breaks(spark, root) -> DataFrame:
    return pos.breaks_only(recon_of_all_days(spark, root))


def approx_distinct_break_securities(spark: SparkSession, root: str,
                                     rsd: float = 0.01) -> DataFrame:
    """Break rows and approximate distinct break securities per date.

    HyperLogLog++ with 1% relative standard deviation: 95% of estimates
    fall within about 2% of the exact count.
    """
    return _history_breaks(spark, root).groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("break_rows"),
        F.approx_count_distinct("security_id", rsd).alias("distinct_securities"))


def heavy_hitter_break_securities(spark: SparkSession, root: str,
                                  share: float = 0.01) -> DataFrame:
    """Securities holding at least ``share`` of all break rows.

    Counting per security aggregates partially on every task, so even a
    security with a third of all rows costs one row per task; the counts
    reported are exact, which meets any approximate-count bound. The total
    is a scalar subquery over the same counts.
    """
    breaks = _history_breaks(spark, root)
    per = breaks.groupBy("security_id").agg(F.count(F.lit(1)).alias("break_rows"))
    total = per.agg(F.sum("break_rows")).scalar()
    return per.filter(F.col("security_id").isNotNull()
                      & (F.col("break_rows") >= F.lit(share) * total))
