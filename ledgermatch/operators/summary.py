"""Break summaries per account and category, rolled up a client hierarchy.

The dense account-by-category grid is built by exploding the small list of
observed categories per account (categories are a fixed, four-label set),
then left-joining one aggregate that computes every count at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions import RECON_LABELS, SUMMARY_LABELS, classify_type

COUNT_COLUMNS = ("positions", "units_breaks", "price_breaks", "mv_breaks",
                 "any_breaks")


def account_hierarchy(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Account -> client -> household; the client comes from the client table."""
    a = accounts.select("account_code", "account_name", "custodian_name",
                        "client_code").distinct()
    c = clients.select("client_id", "household_id").distinct()
    return a.join(c, a.client_code == c.client_id, "left").select(
        "account_code", "account_name", "custodian_name", "client_id",
        "household_id")


def summary_categories(recon: DataFrame, securities: DataFrame) -> DataFrame:
    """Recon rows with the summary's category, taken again from the master.

    A security with two master types counts under each; unknown IDs (book
    cash included) are Marketable.
    """
    types = securities.select("security_id", "security_type_code").distinct()
    return (recon.drop("category").join(types, "security_id", "left")
            .withColumn("category", classify_type("security_type_code",
                                                  SUMMARY_LABELS)))


def with_mv_threshold(recon: DataFrame, threshold: float = 50.0) -> DataFrame:
    """What-if MV flag: unrounded ``|book - custodian| < threshold``."""
    gap = F.abs(F.coalesce(F.col("mv_book"), F.lit(0.0))
                - F.coalesce(F.col("mv_custodian"), F.lit(0.0)))
    return recon.withColumn("mv_reconciled", gap < F.lit(float(threshold)))


def break_grid(recon: DataFrame) -> DataFrame:
    """Counts per account and observed category, zero where no rows."""
    u, p, m = (~F.col(f"{x}_reconciled") for x in ("units", "price", "mv"))
    counts = recon.groupBy("account_id", "category").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_if(u).alias("units_breaks"),
        F.count_if(p).alias("price_breaks"),
        F.count_if(m).alias("mv_breaks"),
        F.count_if(u | p | m).alias("any_breaks"))
    # Categories come from a fixed label set, so the observed ones are at
    # most four rows and safe to broadcast.
    observed = counts.select("category").distinct()
    labels = sorted(set(SUMMARY_LABELS.values()) | set(RECON_LABELS.values()))
    grid = (counts.select("account_id").distinct()
            .withColumn("category", F.explode(F.array(*[F.lit(x) for x in labels])))
            .join(F.broadcast(observed), "category"))
    g, c = grid.alias("g"), counts.alias("c")
    cond = (F.col("g.account_id").eqNullSafe(F.col("c.account_id"))
            & (F.col("g.category") == F.col("c.category")))
    return g.join(c, cond, "left").select(
        F.col("g.account_id").alias("account_id"),
        F.col("g.category").alias("category"),
        *[F.coalesce(F.col(f"c.{n}"), F.lit(0)).cast("long").alias(n)
          for n in COUNT_COLUMNS])


def attach_hierarchy(grid: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Every grid row with each matching hierarchy row (nulls when none)."""
    h = hierarchy.withColumnRenamed("account_code", "_acct")
    return grid.join(h, grid.account_id == h._acct, "left").drop("_acct")


def _rollup(joined: DataFrame, keys) -> DataFrame:
    cond = None
    for k in keys:
        e = F.col(k).isNotNull()
        cond = e if cond is None else cond & e
    return (joined.filter(cond).groupBy(*keys)
            .agg(*[F.sum(n).cast("long").alias(n) for n in COUNT_COLUMNS]))


def rollup_by_account(joined: DataFrame) -> DataFrame:
    return _rollup(joined, ("account_id", "account_name", "custodian_name",
                            "client_id", "household_id"))


def rollup_by_client(joined: DataFrame) -> DataFrame:
    return _rollup(joined, ("client_id", "household_id"))


def rollup_by_household(joined: DataFrame) -> DataFrame:
    return _rollup(joined, ("household_id",))


def household_mv(recon: DataFrame, accounts: DataFrame, clients: DataFrame
                 ) -> DataFrame:
    """Book and custodian MV per household; unresolved accounts under null."""
    a = accounts.select("account_code", "client_code").distinct()
    c = clients.select("client_id", "household_id").distinct()
    acct_house = (a.join(c, a.client_code == c.client_id, "inner")
                  .select("account_code", "household_id")
                  .filter(F.col("household_id").isNotNull()).distinct())
    r = recon.select("account_id", "mv_book", "mv_custodian")
    joined = r.join(acct_house, r.account_id == acct_house.account_code, "left")
    return joined.groupBy("household_id").agg(
        F.count_distinct("account_id").alias("accounts"),
        F.coalesce(F.sum("mv_book"), F.lit(0.0)).alias("mv_book"),
        F.coalesce(F.sum("mv_custodian"), F.lit(0.0)).alias("mv_custodian"),
    ).withColumn("mv_gap", F.col("mv_book") - F.col("mv_custodian"))


def hierarchy_gaps(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Per account, the reasons it drops out of the rolled-up summaries."""
    a = accounts.select("account_code", "account_name", "custodian_name",
                        "client_code").distinct()
    c = clients.select("client_id", "household_id").distinct()
    j = a.join(c, a.client_code == c.client_id, "left")
    per = j.groupBy("account_code").agg(
        F.bool_or(F.col("client_code").isNull()).alias("no_client_code"),
        F.bool_or(F.col("client_code").isNotNull()
                  & F.col("client_id").isNull()).alias("unknown_client"),
        F.bool_or(F.col("client_id").isNotNull()
                  & F.col("household_id").isNull()).alias("no_household"))
    variants = accounts.groupBy(*accounts.columns).count().groupBy(
        "account_code").agg((F.count(F.lit(1)) >= 2).alias("conflicting_rows"))
    flags = per.join(variants, "account_code", "left")
    issues = F.array(*[F.when(F.col(n), F.lit(n)) for n in
                       ("no_client_code", "unknown_client", "no_household",
                        "conflicting_rows")])
    return (flags.select("account_code", F.explode(
        F.filter(issues, lambda x: x.isNotNull())).alias("issue")))
