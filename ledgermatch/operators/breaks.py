"""Break tracking across snapshot dates.

Day-over-day comparisons use semi and anti joins on the break key, so a key
with k break rows gives k rows, never k times the other side. Histories per
key use windows partitioned by the key; each such partition holds at most
one row per snapshot date, so its size is bounded by the calendar however
skewed the data is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgermatch.operators.positions import BOOK_CASH_ID, exact_sum

BREAK_KEY = ("account_id", "security_id")


def _null_safe(left: DataFrame, right: DataFrame, pairs) -> F.Column:
    cond = None
    for lc, rc in pairs:
        e = left[lc].eqNullSafe(right[rc])
        cond = e if cond is None else cond & e
    return cond


def break_keys(breaks: DataFrame) -> DataFrame:
    """Distinct (account, security) keys of a breaks report."""
    return breaks.select(*BREAK_KEY).distinct()


def new_breaks(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Current break rows whose key did not break last time (nulls equal)."""
    prev = break_keys(previous)
    return current.join(prev, _null_safe(current, prev, zip(BREAK_KEY, BREAK_KEY)),
                        "left_anti")


def fixed_breaks(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Previous break rows whose key no longer breaks, with old values."""
    cur = break_keys(current)
    return previous.join(cur, _null_safe(previous, cur, zip(BREAK_KEY, BREAK_KEY)),
                         "left_anti")


def custodian_lookup_keys(keys: DataFrame, cash_alias: str) -> DataFrame:
    """Break keys as the custodian spells them: book cash back to its ID."""
    return keys.withColumn(
        "lookup_id", F.when(F.col("security_id") == BOOK_CASH_ID,
                            F.lit(cash_alias)).otherwise(F.col("security_id")))


def rows_for_keys(rows: DataFrame, keys: DataFrame, account_col: str,
                  security_col: str) -> DataFrame:
    """Rows whose (account, security) equals a key, each row once."""
    lk = keys.select(F.col("account_id").alias("_ka"),
                     F.col("lookup_id").alias("_ks")).distinct()
    return rows.join(lk, _null_safe(rows, lk, [(account_col, "_ka"),
                                               (security_col, "_ks")]),
                     "left_semi")


def position_totals(lots: DataFrame) -> DataFrame:
    """Custodian units and MV per folder date, account and security."""
    return (lots.groupBy("snapshot_date", "account_code", "security_id")
            .agg(F.coalesce(exact_sum("current"), F.lit(0.0)).alias("units"),
                 F.coalesce(exact_sum("mv_local"), F.lit(0.0)).alias("mv")))


def date_index(dates: DataFrame, column: str = "snapshot_date") -> DataFrame:
    """Distinct dates numbered 1..n in order.

    The input is a set of delivery dates, bounded by the calendar, so the
    single ordered window over it is cheap at any data volume.
    """
    d = dates.select(F.col(column).alias("snapshot_date")).filter(
        F.col("snapshot_date").isNotNull()).distinct()
    return d.withColumn("idx", F.row_number().over(Window.orderBy("snapshot_date")))


def break_matrix(lots: DataFrame, keys: DataFrame, measure: str, dates: list,
                 cash_alias: str) -> DataFrame:
    """Long key-by-date grid of custodian totals for break keys.

    ``measure`` is ``units`` (sum of current) or ``mv`` (sum of mv_local).
    Only keys with some nonzero total appear; each gets every date, with 0
    where the folder has no row. The grid is made by exploding the (small,
    calendar-bounded) date list per key, not by a cross join.
    """
    source = {"units": "current", "mv": "mv_local"}[measure]
    keys = custodian_lookup_keys(keys, cash_alias)
    if not dates:
        return keys.select("account_id", "security_id",
                           F.lit(None).cast("date").alias("snapshot_date"),
                           F.lit(None).cast("double").alias(measure)).limit(0)
    lo = min(dates)
    scoped = lots.filter(F.col("snapshot_date") >= F.lit(lo))
    hits = rows_for_keys(scoped, keys, "account_code", "security_id")
    totals = (hits.groupBy("account_code", "security_id", "snapshot_date")
              .agg(F.coalesce(exact_sum(source), F.lit(0.0)).alias(measure)))
    nonzero = (totals.filter(F.col(measure) != 0)
               .select(F.col("account_code").alias("_ka"),
                       F.col("security_id").alias("_ks")).distinct())
    kk = keys.select("account_id", "security_id", "lookup_id").distinct()
    live = kk.join(nonzero, _null_safe(kk, nonzero, [("account_id", "_ka"),
                                                     ("lookup_id", "_ks")]),
                   "left_semi")
    grid = live.withColumn("snapshot_date", F.explode(
        F.array(*[F.lit(d) for d in sorted(dates)])))
    t = totals.alias("t")
    g = grid.alias("g")
    cond = (F.col("g.account_id").eqNullSafe(F.col("t.account_code"))
            & F.col("g.lookup_id").eqNullSafe(F.col("t.security_id"))
            & (F.col("g.snapshot_date") == F.col("t.snapshot_date")))
    return g.join(t, cond, "left").select(
        F.col("g.account_id").alias("account_id"),
        F.col("g.security_id").alias("security_id"),
        F.col("g.snapshot_date").alias("snapshot_date"),
        F.coalesce(F.col(f"t.{measure}"), F.lit(0.0)).alias(measure))


def matrix_wide(matrix: DataFrame, measure: str, dates: list) -> DataFrame:
    """The long grid pivoted to one column per snapshot date, in order."""
    return (matrix.groupBy("account_id", "security_id")
            .pivot("snapshot_date", sorted(dates))
            .agg(F.first(measure)))


def open_keys(multi_breaks: DataFrame) -> DataFrame:
    """Distinct (snapshot date, key) pairs that are breaking."""
    return multi_breaks.select("snapshot_date", *BREAK_KEY).distinct()


def break_aging(keys: DataFrame, dates: DataFrame) -> DataFrame:
    """Consecutive snapshot dates each open break has been breaking.

    Gaps and islands: within a key, ``idx - row_number`` is constant over a
    run of consecutive dates, so it names the run.
    """
    k = keys.join(F.broadcast(dates), "snapshot_date")
    by_key = Window.partitionBy(*BREAK_KEY).orderBy("idx")
    k = k.withColumn("_run", F.col("idx") - F.row_number().over(by_key))
    run = Window.partitionBy(*BREAK_KEY, "_run").orderBy("idx")
    run_all = Window.partitionBy(*BREAK_KEY, "_run")
    return k.select(
        "snapshot_date", *BREAK_KEY,
        F.row_number().over(run).cast("int").alias("open_days"),
        F.min("snapshot_date").over(run_all).alias("first_open_date"))


def break_resolutions(keys: DataFrame, dates: DataFrame) -> DataFrame:
    """Every break run that was fixed, with how long it stayed open.

    A run is a stretch of consecutive snapshot dates on which a key breaks
    (gaps and islands, as in :func:`break_aging`); it is resolved when the
    next snapshot date exists and the key no longer breaks there. Runs
    still open on the last date are left out. A run that was already open
    on the first date of the history is flagged, since it may have opened
    earlier. Each group holds at most one row per snapshot date.
    """
    k = keys.join(F.broadcast(dates), "snapshot_date")
    by_key = Window.partitionBy(*BREAK_KEY).orderBy("idx")
    k = k.withColumn("_run", F.col("idx") - F.row_number().over(by_key))
    runs = k.groupBy(*BREAK_KEY, "_run").agg(
        F.min("snapshot_date").alias("first_open_date"),
        F.max("snapshot_date").alias("last_open_date"),
        F.min("idx").alias("_first"), F.max("idx").alias("_last"),
        F.count(F.lit(1)).cast("int").alias("open_days"))
    fixed = dates.select((F.col("idx") - 1).alias("_last"),
                         F.col("snapshot_date").alias("fixed_date"))
    return runs.join(F.broadcast(fixed), "_last").select(
        *BREAK_KEY, "first_open_date", "last_open_date", "fixed_date",
        "open_days", (F.col("_first") == 1).alias("open_since_first_snapshot"))


def break_churn(keys: DataFrame, dates: DataFrame) -> DataFrame:
    """Keys opened, closed and kept per snapshot date versus the one before."""
    k = keys.join(F.broadcast(dates), "snapshot_date")
    w = Window.partitionBy(*BREAK_KEY).orderBy("idx")
    k = k.withColumns({"_prev": F.lag("idx").over(w),
                       "_next": F.lead("idx").over(w)})
    kept = F.col("_prev") == F.col("idx") - 1
    on_day = (k.groupBy("idx").agg(
        F.count(F.lit(1)).alias("open_keys"),
        F.count_if(~F.coalesce(kept, F.lit(False))).alias("new_keys"),
        F.count_if(F.coalesce(kept, F.lit(False))).alias("kept_keys")))
    closes = (k.filter(F.col("_next").isNull()
                       | (F.col("_next") != F.col("idx") + 1))
              .groupBy((F.col("idx") + 1).alias("idx"))
              .agg(F.count(F.lit(1)).alias("fixed_keys")))
    days = dates.filter(F.col("idx") > 1)
    out = days.join(on_day, "idx", "left").join(closes, "idx", "left")
    return out.select(
        "snapshot_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("open_keys", "new_keys", "fixed_keys", "kept_keys")])


def position_day_changes(totals: DataFrame, dates: DataFrame,
                         min_change: float = 0.0005) -> DataFrame:
    """Day-over-day change of unit totals per account and security.

    A key absent on a date has 0 units there, so an opened position has
    ``prev_units`` 0 and a closed one ``units`` 0.
    """
    keys = ("account_code", "security_id")
    t = totals.select("snapshot_date", *keys, "units").join(
        F.broadcast(dates), "snapshot_date")
    w = Window.partitionBy(*keys).orderBy("idx")
    t = t.withColumns({"_prev": F.lag("idx").over(w),
                       "_prev_units": F.lag("units").over(w),
                       "_next": F.lead("idx").over(w)})
    present = t.filter(F.col("idx") > 1).select(
        "snapshot_date", *keys,
        F.when(F.col("_prev") == F.col("idx") - 1, F.col("_prev_units"))
        .otherwise(F.lit(0.0)).alias("prev_units"),
        "units")
    closed = (t.filter(F.col("_next").isNull()
                       | (F.col("_next") != F.col("idx") + 1))
              .select((F.col("idx") + 1).alias("idx"), *keys,
                      F.col("units").alias("prev_units"),
                      F.lit(0.0).alias("units"))
              .join(F.broadcast(dates), "idx")
              .select("snapshot_date", *keys, "prev_units", "units"))
    both = present.unionByName(closed)
    both = both.withColumn("change", F.col("units") - F.col("prev_units"))
    return both.filter(F.abs(F.col("change")) >= F.lit(min_change))
