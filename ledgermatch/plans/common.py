"""Parameter defaults shared by the jobs.

Jobs that work on "today" default to the latest delivered custodian
snapshot date, "the previous day" to the snapshot before it, and history
windows to the two weeks before today. Only these few dates are ever
collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions import as_date

HISTORY_DAYS = 14


def nth_latest_date(df: DataFrame, column: str, n: int = 1,
                    before=None) -> dt.date | None:
    """The n-th largest distinct value of a date column (None if absent)."""
    dates = df.select(F.col(column).alias("d")).filter(F.col("d").isNotNull())
    if before is not None:
        dates = dates.filter(F.col("d") < F.lit(as_date(before)))
    rows = dates.distinct().orderBy(F.col("d").desc()).limit(n).collect()
    return rows[n - 1]["d"] if len(rows) >= n else None


def distinct_dates(df: DataFrame, column: str, since=None) -> list[dt.date]:
    """Sorted distinct values of a date column; bounded by the calendar."""
    dates = df.select(F.col(column).alias("d")).filter(F.col("d").isNotNull())
    if since is not None:
        dates = dates.filter(F.col("d") >= F.lit(as_date(since)))
    return [r["d"] for r in dates.distinct().orderBy("d").collect()]


def resolve_today(lots: DataFrame, date=None) -> dt.date:
    date = as_date(date) or nth_latest_date(lots, "snapshot_date")
    if date is None:
        raise ValueError("no custodian snapshot to reconcile")
    return date


def resolve_previous(lots: DataFrame, date, previous=None) -> dt.date | None:
    return as_date(previous) or nth_latest_date(lots, "snapshot_date",
                                                before=date)


def resolve_since(date, since=None) -> dt.date:
    return as_date(since) or (as_date(date) - dt.timedelta(days=HISTORY_DAYS))
