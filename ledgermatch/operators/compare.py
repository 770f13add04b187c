"""Comparing NAV histories of two environments, metric by metric.

Both sides are aligned with one full outer join on (entity, month); the
comparison itself is a single projection. Three tolerance rules exist:
absolute diff rounded to 4 places and held to a threshold (environment
recon), and signed unrounded diff with per-metric tolerances (regression).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgermatch.functions import negate, round_half_even
from ledgermatch.sources.schemas import NAV_METRICS

SERIES_KEYS = ("entity_id", "period_end")
REGRESSION_TOLERANCE = 0.01
# Total return is a ratio, so it is held to a much finer tolerance.
REGRESSION_OVERRIDES = {"total_return": 0.0001}


def nav_side(nav: DataFrame, environment: str, level: str | None = None,
             metrics=NAV_METRICS) -> DataFrame:
    """One environment's series (optionally one level), identical rows once."""
    df = nav.filter(F.col("environment") == environment)
    if level is not None:
        df = df.filter(F.col("level") == level)
    return df.select(*SERIES_KEYS, *metrics).distinct()


def common_entities(base: DataFrame, target: DataFrame,
                    key: str = "entity_id") -> tuple[DataFrame, DataFrame]:
    """Both sides limited to entities present on both."""
    b_ids = base.select(key).distinct()
    t_ids = target.select(key).distinct()
    return (base.join(t_ids, key, "left_semi"),
            target.join(b_ids, key, "left_semi"))


def align_series(base: DataFrame, target: DataFrame, keys=SERIES_KEYS,
                 metrics=NAV_METRICS) -> DataFrame:
    """Full outer join on the keys; a missing side or null metric is 0."""
    b, t = base.alias("b"), target.alias("t")
    cond = None
    for k in keys:
        e = F.col(f"b.{k}").eqNullSafe(F.col(f"t.{k}"))
        cond = e if cond is None else cond & e
    return b.join(t, cond, "full").select(
        *[F.coalesce(F.col(f"b.{k}"), F.col(f"t.{k}")).alias(k) for k in keys],
        *[F.coalesce(F.col(f"b.{m}"), F.lit(0.0)).alias(f"{m}_base") for m in metrics],
        *[F.coalesce(F.col(f"t.{m}"), F.lit(0.0)).alias(f"{m}_target") for m in metrics])


def abs_diff_columns(df: DataFrame, metrics=NAV_METRICS, places: int = 4
                     ) -> DataFrame:
    """``m_diff = round(|base - target|, places)`` per metric."""
    return df.withColumns({
        f"{m}_diff": round_half_even(F.abs(F.col(f"{m}_base") - F.col(f"{m}_target")),
                                     places) for m in metrics})


def signed_tolerance_check(df: DataFrame, metrics=NAV_METRICS,
                           default: float = REGRESSION_TOLERANCE,
                           overrides: dict | None = None) -> DataFrame:
    """``m_diff = target - base``; reconciled when ``|m_diff|`` is below
    the metric's tolerance."""
    overrides = REGRESSION_OVERRIDES if overrides is None else overrides
    out = {}
    for m in metrics:
        diff = F.col(f"{m}_target") - F.col(f"{m}_base")
        out[f"{m}_diff"] = diff
        out[f"{m}_reconciled"] = F.abs(diff) < F.lit(float(overrides.get(m, default)))
    return df.withColumns(out)


def comparison_layout(df: DataFrame, keys, metrics=NAV_METRICS,
                      flags: bool = False) -> DataFrame:
    """Keys first, then each metric's base, target, diff (and flag)."""
    cols = list(keys)
    for m in metrics:
        cols += [f"{m}_base", f"{m}_target", f"{m}_diff"]
        if flags:
            cols.append(f"{m}_reconciled")
    return df.select(*cols)


def exclude_dates(df: DataFrame, column: str, dates) -> DataFrame:
    """Drops the listed dates; a null date stays."""
    lits = [F.lit(d).cast("date") for d in dates]
    return df.filter(F.col(column).isNull() | ~F.col(column).isin(*lits))


def any_over_threshold(df: DataFrame, cols, threshold: float = 1.0) -> DataFrame:
    """Rows where any listed column is strictly above the threshold."""
    return df.filter(F.greatest(*[F.col(c) for c in cols]) > F.lit(float(threshold)))


def any_unreconciled(df: DataFrame, metrics=NAV_METRICS) -> DataFrame:
    cond = None
    for m in metrics:
        e = ~F.col(f"{m}_reconciled")
        cond = e if cond is None else cond | e
    return df.filter(cond)


def count_metric_breaks(df: DataFrame, entity: str = "entity_id",
                        metrics=NAV_METRICS, threshold: float = 1.0) -> DataFrame:
    """Per entity and metric, the rows whose diff is above the threshold."""
    return df.groupBy(entity).agg(*[
        F.count_if(F.col(f"{m}_diff") > F.lit(float(threshold))).alias(f"{m}_breaks")
        for m in metrics])


def coverage(nav: DataFrame, base_env: str, target_env: str) -> DataFrame:
    """Months each environment has per (level, entity)."""
    rows = (nav.filter(F.col("environment").isin(base_env, target_env))
            .select("level", "entity_id", "period_end",
                    (F.col("environment") == base_env).alias("_b"),
                    (F.col("environment") == target_env).alias("_t")))
    months = (rows.groupBy("level", "entity_id", "period_end")
              .agg(F.bool_or("_b").alias("_b"), F.bool_or("_t").alias("_t")))
    has = F.col("period_end").isNotNull()
    out = months.groupBy("level", "entity_id").agg(
        F.count_if(has & F.col("_b")).alias("base_months"),
        F.count_if(has & F.col("_t")).alias("target_months"),
        F.count_if(has & F.col("_b") & F.col("_t")).alias("both_months"))
    return out.withColumns({
        "only_base": F.col("base_months") - F.col("both_months"),
        "only_target": F.col("target_months") - F.col("both_months")})


def month_gaps(nav: DataFrame) -> DataFrame:
    """Series with month ends missing between their first and last month.

    The number of month ends in ``[first, last]`` is computed from the two
    dates, so no calendar is materialised per series.
    """
    keys = ("environment", "level", "entity_id")
    pe = F.col("period_end")
    per = nav.filter(pe.isNotNull()).groupBy(*keys).agg(
        F.min(pe).alias("first_month"), F.max(pe).alias("last_month"),
        F.count_distinct(pe).alias("months_present"),
        F.count_distinct(F.when(pe == F.last_day(pe), pe)).alias("_month_ends"))
    first_me = F.last_day(F.col("first_month"))
    last_me = F.when(F.col("last_month") == F.last_day(F.col("last_month")),
                     F.col("last_month")).otherwise(
        F.last_day(F.add_months(F.col("last_month"), -1)))
    span = F.greatest(F.round(F.months_between(last_me, first_me)).cast("long") + 1,
                      F.lit(0).cast("long"))
    out = per.withColumn("months_missing", span - F.col("_month_ends"))
    return out.filter(F.col("months_missing") > 0).select(
        *keys, "first_month", "last_month", "months_present", "months_missing")


def entity_export_summary(series: DataFrame) -> DataFrame:
    """Rows, first and last month per entity of an exported series."""
    return series.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("period_end").alias("first_month"),
        F.max("period_end").alias("last_month"))


def linked_returns(nav: DataFrame, base: str, target: str) -> DataFrame:
    """Returns linked over each calendar year and since inception, per side.

    Identical rows count once, a null return is 0 and missing months are
    skipped. A side without rows in a year has no returns for it. One hash
    partitioning by entity serves all steps: a series is bounded by its months.
    """
    sides = {"base": base, "target": target}
    rows = (nav.filter(F.col("environment").isin(base, target))
            .repartition("level", "entity_id").distinct()
            .withColumn("year", F.year("period_end")))
    growth = F.lit(1.0) + F.coalesce(F.col("total_return"), F.lit(0.0))
    years = rows.groupBy("level", "entity_id", "year").agg(*[
        column for side, environment in sides.items()
        for here in [F.col("environment") == environment]
        for column in (F.size(F.collect_set(F.when(here, F.col("period_end")))).cast("long").alias(f"months_{side}"),
                       F.product(F.when(here, growth).otherwise(1.0)).alias(f"_{side}"))])
    so_far = (Window.partitionBy("level", "entity_id").orderBy("year")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    linked = years.withColumns({f"_{side}_all": F.product(f"_{side}").over(so_far) for side in sides})

    def rounded(span: str) -> list[F.Column]:
        suffix = "" if span == "year" else "_all"
        b, t = (F.when(F.col(f"months_{side}") > 0, F.col(f"_{side}{suffix}") - 1) for side in sides)
        return [round_half_even(c, 6).alias(f"{span}_{name}")
                for name, c in (("base", b), ("target", t), ("diff", t - b))]

    return linked.select("level", "entity_id", "year", "months_base", "months_target",
                         *rounded("year"), *rounded("inception"))


def expected_fees(series: DataFrame, schedules: DataFrame) -> DataFrame:
    """Each month's charged fee against the fee of the account's schedule.

    A later schedule replaces the earlier one. Each tier's rate applies to the
    part of the market value between its lower bound and the next one; of tiers
    with equal bounds the one with the highest ID counts. An account's
    schedules are gathered into one row, so each month meets them in one join.
    """
    tiers = (schedules.dropna(subset=["account_code", "valid_from", "lower_bound", "annual_rate"])
             .groupBy("account_code", "valid_from", "lower_bound")
             .agg(F.max_by("annual_rate", "tier_id").alias("rate")))
    per_account = (tiers.groupBy("account_code", "valid_from")
                   .agg(F.sort_array(F.collect_list(F.struct("lower_bound", "rate"))).alias("tiers"))
                   .groupBy("account_code")
                   .agg(F.collect_list(F.struct("valid_from", "tiers")).alias("_schedules")))
    value, tier = F.col("market_value_eop"), F.col("_schedule.tiers")

    def part(t: F.Column, i: F.Column) -> F.Column:
        upper = F.least(value, F.get(tier, i + 1)["lower_bound"])
        return F.greatest(upper - t["lower_bound"], F.lit(0.0)) * t["rate"]

    fee = F.aggregate(F.transform(tier, part), F.lit(0.0), lambda total, x: total + x) / 12
    return (series.join(per_account, series.entity_id == per_account.account_code, "left")
            .withColumn("_schedule", F.array_max(F.filter(
                "_schedules", lambda s: s["valid_from"] <= F.col("period_end"))))
            .withColumn("expected_fee", F.when(value.isNotNull(), fee))
            .withColumn("charged_fee", negate("fees"))
            .select("entity_id", "period_end", "market_value_eop",
                    F.col("_schedule.valid_from").alias("schedule_from"), "expected_fee",
                    "charged_fee", (F.col("charged_fee") - F.col("expected_fee")).alias("difference")))
