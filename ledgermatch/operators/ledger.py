"""A ledger of break runs that new snapshot dates advance.

A run is an unbroken series of snapshot dates on which a key breaks. Runs follow
from the break keys of each date alone, so past dates are never reconciled
again. A date after all others only touches the latest run of each key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgermatch.operators.breaks import BREAK_KEY, date_index

OPEN_KEYS = "snapshot_date date, account_id string, security_id string, mv_diff double"
RUN_TYPES = {"account_id": "string", "security_id": "string", "first_open_date": "date", "last_open_date": "date",
             "fixed_date": "date", "open_days": "int", "earlier_runs": "long", "first_mv_diff": "double",
             "last_mv_diff": "double", "peak_mv_diff": "double"}
RUNS = ", ".join(map(" ".join, RUN_TYPES.items()))
LATEST = "latest"  # the part with each key's last run


def open_keys(breaks: DataFrame) -> DataFrame:
    """One row for each date and breaking key, with its highest MV difference."""
    return breaks.groupBy("snapshot_date", *BREAK_KEY).agg(F.max("mv_diff").alias("mv_diff"))


def build_runs(keys: DataFrame, dates: DataFrame) -> DataFrame:
    """All runs of the given open keys over the given snapshot dates.

    ``part`` is `latest` for a key's last run and `earlier` for the others.
    """
    days = date_index(dates)
    own = Window.partitionBy(*BREAK_KEY)
    numbered = keys.join(F.broadcast(days), "snapshot_date").withColumn(
        "run", F.col("idx") - F.row_number().over(own.orderBy("idx")))
    runs = numbered.groupBy(*BREAK_KEY, "run").agg(
        F.min("snapshot_date").alias("first_open_date"), F.max("snapshot_date").alias("last_open_date"),
        F.max("idx").alias("idx"), F.count("*").cast("int").alias("open_days"),
        F.min_by("mv_diff", "idx").alias("first_mv_diff"), F.max_by("mv_diff", "idx").alias("last_mv_diff"),
        F.max("mv_diff").alias("peak_mv_diff"))
    following = days.select((F.col("idx") - 1).alias("idx"), F.col("snapshot_date").alias("fixed_date"))
    return (runs.join(F.broadcast(following), "idx", "left")
            .withColumn("earlier_runs", F.row_number().over(own.orderBy("first_open_date")).cast("long") - 1)
            .withColumn("part", F.when(F.lead("idx").over(own.orderBy("first_open_date")).isNull(), LATEST)
                        .otherwise("earlier")).select(*RUN_TYPES, "part"))


def advance_runs(latest: DataFrame, keys: DataFrame, today: dt.date, previous: dt.date) -> DataFrame:
    """The latest runs after one more date, whose open keys are given.

    A key that breaks again after a pause gets a new run. Its run before goes to
    a part named for the date.
    """
    run, key = latest.alias("run"), keys.select(*BREAK_KEY, "mv_diff", F.lit(True).alias("open")).alias("key")
    both = run.join(key, F.expr(" AND ".join(f"run.{c} <=> key.{c}" for c in BREAK_KEY)), "full")
    was_open = F.coalesce(F.col("last_open_date") == F.lit(previous), F.lit(False))
    is_open, known = F.coalesce("open", F.lit(False)), F.col("first_open_date").isNotNull()
    day, mv = F.lit(today), F.col("mv_diff")

    def row(part, **changed) -> F.Column:
        columns = [changed.get(c, F.col(f"run.{c}")).cast(kind).alias(c) for c, kind in RUN_TYPES.items()]
        return F.struct(*columns, part.alias("part"))

    old = row(F.when(is_open & ~was_open, F.concat(F.lit("before-"), day.cast("string"))).otherwise(LATEST),
              last_open_date=F.when(is_open & was_open, day).otherwise(F.col("last_open_date")),
              fixed_date=F.when(~is_open & was_open, day).otherwise(F.col("fixed_date")),
              open_days=F.col("open_days") + (is_open & was_open).cast("int"),
              last_mv_diff=F.when(is_open & was_open, mv).otherwise(F.col("last_mv_diff")),
              peak_mv_diff=F.when(is_open & was_open, F.greatest("peak_mv_diff", mv)).otherwise(F.col("peak_mv_diff")))
    new = row(F.lit(LATEST), **{c: F.col(f"key.{c}") for c in BREAK_KEY}, first_open_date=day, last_open_date=day,
              fixed_date=F.lit(None), open_days=F.lit(1), earlier_runs=F.coalesce(F.col("earlier_runs") + 1, F.lit(0)),
              first_mv_diff=mv, last_mv_diff=mv, peak_mv_diff=mv)
    rows = F.array_compact(F.array(F.when(known, old), F.when(is_open & ~was_open, new)))
    return both.select(F.explode(rows).alias("row")).select("row.*")
