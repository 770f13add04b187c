"""Why breaks are there: faults of the feeds, cleaning rules, and late lots.

A position's reconciliation depends only on the rows of its own key. So breaks
are explained by reconciling their own rows again with one thing changed, not
the whole feeds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions import null_safe_join_cond, round_half_even, utc_midnight
from ledgermatch.operators import positions as pos
from ledgermatch.operators.breaks import BREAK_KEY

DATED_KEY = ("snapshot_date", *BREAK_KEY)
REPORTED = "snapshot_date date, account_id string, security_id string, units_diff double, mv_diff double"


def _one_price(lots: DataFrame) -> DataFrame:
    """Every lot at the highest price of its date, account and security."""
    keys = ["snapshot_date", "account_code", "security_id"]
    highest = lots.groupBy(*keys).agg(F.max("price").alias("_price")).withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [lots[k].eqNullSafe(highest[f"_{k}"]) for k in keys]
    return lots.drop("price").join(highest, same, "left").withColumnRenamed("_price", "price").select(*lots.columns)


# What could be wrong with the rows of a break, and the change that undoes it.
BOOK_CAUSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "dead": lambda book: book.withColumn("is_dead", F.lit("f")),
    "sleeve": lambda book: book.withColumn("account", F.substring_index("account", "_", 1)),
}
LOT_CAUSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "date": lambda lots: lots.withColumn("position_date", F.col("snapshot_date")),
    "repeats": lambda lots: lots.distinct(),
    "prices": _one_price,
}


def rows_of_breaks(keys: DataFrame, book: DataFrame, lots: DataFrame,
                   cash_alias: str = pos.CUSTODIAN_CASH_ID) -> tuple[DataFrame, DataFrame]:
    """The book and custodian rows that can bear on the given (dated) break keys.

    Sleeve accounts (`A_1`) are kept with the account they belong to.
    """
    def near(df: DataFrame, date: str, account: F.Column, security: str) -> DataFrame:
        named = pos.alias_security(df.withColumns({"_d": F.col(date), "_a": account, "_s": F.col(security)}),
                                   "_s", {cash_alias: pos.BOOK_CASH_ID})
        wanted = keys.select(*[F.col(k).alias(c) for k, c in zip(DATED_KEY, ("_d", "_a", "_s"))])
        return named.join(wanted, null_safe_join_cond(named, wanted, ("_d", "_a", "_s")), "left_semi").select(*df.columns)

    return (near(book, "position_date", F.substring_index("account", "_", 1), "instrument"),
            near(lots, "snapshot_date", F.col("account_code"), "security_id"))


def break_causes(keys: DataFrame, book: DataFrame, lots: DataFrame, securities: DataFrame,
                 cash_alias: str = pos.CUSTODIAN_CASH_ID,
                 tolerances: pos.Tolerances = pos.DEFAULT_TOLERANCES) -> DataFrame:
    """For each dated break key, the changes that alone would end the break.

    ``book`` and ``lots`` are those of :func:`rows_of_breaks`. A break that no
    change ends has an empty list.
    """
    dates = keys.select("snapshot_date").distinct()
    trials = {name: (change(book), lots) for name, change in BOOK_CAUSES.items()}
    trials |= {name: (book, change(lots)) for name, change in LOT_CAUSES.items()}
    found = keys.select(*DATED_KEY, F.lit(None).cast("string").alias("_left"))
    for name, (changed_book, changed_lots) in trials.items():
        breaks = pos.breaks_only(pos.multi_day_recon(changed_book, changed_lots, securities, cash_alias,
                                                     tolerances, folder_dates=dates))
        found = found.unionByName(breaks.select(*DATED_KEY, F.lit(name).alias("_left")))
    names = F.array(*map(F.lit, trials))
    return (found.groupBy(*DATED_KEY)
            .agg(F.collect_set("_left").alias("_left"), F.bool_or(F.col("_left").isNull()).alias("_open"))
            .filter("_open").select(*DATED_KEY, F.array_except(names, "_left").alias("causes")))


def known_at_cutoff(cutoff_hour: int = 9) -> F.Column:
    """Whether a lot had arrived by that hour (UTC) of its snapshot date."""
    cutoff = utc_midnight("snapshot_date") + F.make_interval(hours=F.lit(cutoff_hour))
    return F.coalesce(F.col("loaded_at") <= cutoff, F.lit(False))


def report_corrections(published: DataFrame, final: DataFrame,
                       least: pos.Tolerances = pos.DEFAULT_TOLERANCES) -> DataFrame:
    """What published break reports got wrong, by date and key.

    A key's figures are its highest differences. Both reports are stacked and
    reduced once, so nulls in keys need no care and no join is made.
    """
    measures = ("units_diff", "mv_diff")
    both = (published.select(*DATED_KEY, *measures, F.lit("published").alias("_report"))
            .unionByName(final.select(*DATED_KEY, *measures, F.lit("final").alias("_report"))))
    figures = {f"{m}_{r}": F.max(F.when(F.col("_report") == r, F.col(m))) for m in measures for r in ("published", "final")}
    keys = both.groupBy(*DATED_KEY).agg(
        *[column.alias(name) for name, column in figures.items()], F.collect_set("_report").alias("_in"))

    def moved(measure: str, by: float) -> F.Column:
        before, after = (F.coalesce(f"{measure}_{r}", F.lit(0.0)) for r in ("published", "final"))
        return round_half_even(F.abs(after - before), least.places) >= by

    change = (F.when(F.size("_in") == 1, F.when(F.array_contains("_in", "final"), "added").otherwise("withdrawn"))
              .when(moved("units_diff", least.units) | moved("mv_diff", least.mv), "changed"))
    return keys.withColumn("change", change).filter("change IS NOT NULL").select(*DATED_KEY, "change", *figures)
