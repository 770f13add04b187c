"""NAV history comparison jobs between environments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.operators import compare as cmp
from ledgermatch.session import shared_dir
from ledgermatch.sources.schemas import NAV_METRICS
from ledgermatch.sources.sinks import write_per_entity
from ledgermatch.sources.tables import Lake

# The year-end month that the environment comparison leaves out.
EXCLUDED_PERIODS = ("2020-12-31",)


def environment_recon(spark: SparkSession, root: str, level: str = "account",
                      base: str = "production", target: str = "staging",
                      excluded=EXCLUDED_PERIODS) -> DataFrame:
    """Month-by-month absolute NAV differences for entities on both sides."""
    nav = Lake(spark, root).nav_series
    b, t = cmp.common_entities(cmp.nav_side(nav, base, level),
                               cmp.nav_side(nav, target, level))
    df = cmp.abs_diff_columns(cmp.align_series(b, t))
    df = cmp.exclude_dates(df, "period_end", excluded)
    return cmp.comparison_layout(df, cmp.SERIES_KEYS)


def environment_recon_over_threshold(spark: SparkSession, root: str,
                                     level: str = "account",
                                     base: str = "production",
                                     target: str = "staging",
                                     threshold: float = 1.0) -> DataFrame:
    """Environment comparison rows with any diff above the threshold."""
    df = environment_recon(spark, root, level, base, target)
    return cmp.any_over_threshold(df, [f"{m}_diff" for m in NAV_METRICS], threshold)


def environment_break_counts(spark: SparkSession, root: str,
                             level: str = "account", base: str = "production",
                             target: str = "staging", threshold: float = 1.0
                             ) -> DataFrame:
    """Per entity, months where each metric differs by more than the threshold."""
    df = environment_recon(spark, root, level, base, target)
    return cmp.count_metric_breaks(df, threshold=threshold)


def nav_regression(spark: SparkSession, root: str, level: str = "account",
                   base: str = "production", target: str = "candidate"
                   ) -> DataFrame:
    """Signed, flagged comparison of a candidate's NAV series with production.

    Fails when either side has no rows, since an empty side would compare
    everything with zero.
    """
    nav = Lake(spark, root).nav_series
    b = cmp.nav_side(nav, base, level)
    t = cmp.nav_side(nav, target, level)
    for name, side in ((base, b), (target, t)):
        if side.isEmpty():
            raise ValueError(f"environment {name!r} has no {level} rows")
    df = cmp.signed_tolerance_check(cmp.align_series(b, t, ("period_end", "entity_id")))
    return cmp.comparison_layout(df, ("period_end", "entity_id"), flags=True)


def nav_regression_unreconciled(spark: SparkSession, root: str,
                                level: str = "account", base: str = "production",
                                target: str = "candidate") -> DataFrame:
    """Regression rows where at least one metric is not reconciled."""
    return cmp.any_unreconciled(nav_regression(spark, root, level, base, target))


def nav_coverage_compare(spark: SparkSession, root: str,
                         base: str = "production", target: str = "staging"
                         ) -> DataFrame:
    """Months each environment has per entity, over all levels."""
    return cmp.coverage(Lake(spark, root).nav_series, base, target)


def nav_month_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Series with months missing between their first and last month."""
    return cmp.month_gaps(Lake(spark, root).nav_series)


def entity_series(spark: SparkSession, root: str, environment: str = "production",
                  level: str = "account") -> DataFrame:
    """One environment and level of the NAV series, identical rows once."""
    nav = Lake(spark, root).nav_series
    return nav.filter((nav.environment == environment) & (nav.level == level)
                      ).distinct()


def nav_series_entity_export(spark: SparkSession, root: str,
                             environment: str = "production",
                             level: str = "account", out: str | None = None) -> DataFrame:
    """Write each entity's series to ``out`` and list rows and months of each.

    :func:`ledgermatch.sources.sinks.read_entity` gives one entity's series.
    ``out`` defaults to a fresh shared folder.
    """
    series = entity_series(spark, root, environment, level)
    return cmp.entity_export_summary(write_per_entity(series, out or shared_dir(spark, "entity-series")))


def linked_return_compare(spark: SparkSession, root: str, base: str = "production",
                          target: str = "candidate") -> DataFrame:
    """Yearly and since-inception returns that two environments would show."""
    return cmp.linked_returns(Lake(spark, root).nav_series, base, target)


def fee_schedule_check(spark: SparkSession, root: str, environment: str = "production"
                       ) -> DataFrame:
    """The fee each account was charged per month against its fee schedule."""
    lake = Lake(spark, root)
    nav = lake.nav_series
    series = nav.filter((nav.environment == environment) & (nav.level == "account")).distinct()
    return cmp.expected_fees(series, lake.fee_schedules)
