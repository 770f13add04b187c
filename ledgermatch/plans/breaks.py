"""Break tracking jobs: new and fixed breaks, their history and ageing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions import as_date
from ledgermatch.operators import breaks as brk
from ledgermatch.operators import diagnosis
from ledgermatch.operators import ledger
from ledgermatch.operators import positions as pos
from ledgermatch.operators import transactions as txn
from ledgermatch.plans.common import (
    distinct_dates, nth_latest_date, resolve_previous, resolve_since,
    resolve_today,
)
from ledgermatch.session import kept, shared_dir
from ledgermatch.sources.parts import PartedTables
from ledgermatch.sources.schemas import RECON_COLUMNS
from ledgermatch.sources.tables import Lake

BREAK_COLUMNS = RECON_COLUMNS + ("reconciled",)
BREAK_REPORTS = ", ".join(
    f"{c} " + ("date" if c.endswith("_date") else "boolean" if c.endswith("reconciled")
               else "double" if c.startswith(pos.MEASURES) else "string")
    for c in ("snapshot_date", *BREAK_COLUMNS))


def _breaks_of(lake: Lake, date, cash_alias, tolerances) -> DataFrame:
    if date is None:
        return _empty_breaks(lake)
    return pos.breaks_only(pos.daily_recon(
        lake.book_positions, lake.custodian_lots, lake.securities, date,
        cash_alias, tolerances))


def _empty_breaks(lake: Lake) -> DataFrame:
    recon = pos.daily_recon(lake.book_positions, lake.custodian_lots,
                            lake.securities, "1900-01-01")
    return pos.breaks_only(recon).limit(0)


def _today_and_previous(lake: Lake, date, previous):
    today = resolve_today(lake.custodian_lots, date)
    return today, resolve_previous(lake.custodian_lots, today, previous)


def daily_new_breaks(spark: SparkSession, root: str, date=None, previous=None,
                     cash_alias: str = pos.CUSTODIAN_CASH_ID,
                     tolerances: pos.Tolerances = pos.DEFAULT_TOLERANCES
                     ) -> DataFrame:
    """Today's breaks whose key did not break on the previous snapshot."""
    lake = Lake(spark, root)
    today, prev = _today_and_previous(lake, date, previous)
    return brk.new_breaks(_breaks_of(lake, today, cash_alias, tolerances),
                          _breaks_of(lake, prev, cash_alias, tolerances))


def daily_fixed_breaks(spark: SparkSession, root: str, date=None, previous=None,
                       cash_alias: str = pos.CUSTODIAN_CASH_ID,
                       tolerances: pos.Tolerances = pos.DEFAULT_TOLERANCES
                       ) -> DataFrame:
    """Previous breaks whose key no longer breaks today, with old values."""
    lake = Lake(spark, root)
    today, prev = _today_and_previous(lake, date, previous)
    return brk.fixed_breaks(_breaks_of(lake, today, cash_alias, tolerances),
                            _breaks_of(lake, prev, cash_alias, tolerances))


def _new_break_keys(lake: Lake, date, previous, cash_alias, tolerances):
    today, prev = _today_and_previous(lake, date, previous)
    new = brk.new_breaks(_breaks_of(lake, today, cash_alias, tolerances),
                         _breaks_of(lake, prev, cash_alias, tolerances))
    return today, brk.custodian_lookup_keys(brk.break_keys(new), cash_alias)


def break_transaction_history(spark: SparkSession, root: str, date=None,
                              since=None, previous=None,
                              cash_alias: str = pos.CUSTODIAN_CASH_ID,
                              tolerances: pos.Tolerances = pos.DEFAULT_TOLERANCES
                              ) -> DataFrame:
    """Custodian transactions since a start date behind today's new breaks."""
    lake = Lake(spark, root)
    today, keys = _new_break_keys(lake, date, previous, cash_alias, tolerances)
    return transactions_behind(lake, keys, resolve_since(today, since))


def transactions_behind(lake: Lake, keys: DataFrame, since) -> DataFrame:
    """Custodian transactions of the given (custodian-spelled) break keys."""
    scoped = lake.custodian_txns.filter(F.col("snapshot_date") >= F.lit(since))
    hits = brk.rows_for_keys(scoped, keys, "account_code", "security_id1")
    return hits.select(F.col("snapshot_date").alias("source"), *txn.TXN_COLUMNS)


def break_position_history(spark: SparkSession, root: str, date=None,
                           since=None, previous=None,
                           cash_alias: str = pos.CUSTODIAN_CASH_ID,
                           tolerances: pos.Tolerances = pos.DEFAULT_TOLERANCES
                           ) -> DataFrame:
    """Unaggregated custodian lots since a start date for new break keys."""
    lake = Lake(spark, root)
    today, keys = _new_break_keys(lake, date, previous, cash_alias, tolerances)
    return positions_behind(lake, keys, resolve_since(today, since))


def positions_behind(lake: Lake, keys: DataFrame, since) -> DataFrame:
    """Custodian lots of the given (custodian-spelled) break keys."""
    scoped = lake.custodian_lots.filter(F.col("snapshot_date") >= F.lit(since))
    hits = brk.rows_for_keys(scoped, keys, "account_code", "security_id")
    return hits.select(F.col("snapshot_date").alias("source"), "position_date",
                       "account_code", "security_id", "current", "price",
                       "mv_local", "loaded_at")


def _matrix(spark, root, measure, date, since, cash_alias, tolerances):
    lake = Lake(spark, root)
    today = resolve_today(lake.custodian_lots, date)
    return matrix_of(lake, _breaks_of(lake, today, cash_alias, tolerances), measure,
                     resolve_since(today, since), cash_alias)


def matrix_of(lake: Lake, breaks: DataFrame, measure: str, since,
              cash_alias: str = pos.CUSTODIAN_CASH_ID) -> tuple[DataFrame, list]:
    """The long matrix of a day's breaks of one measure, and its dates."""
    keys = breaks.filter(~F.col(f"{measure}_reconciled")).select(*brk.BREAK_KEY).distinct()
    dates = distinct_dates(lake.custodian_lots, "snapshot_date", since)
    return brk.break_matrix(lake.custodian_lots, keys, measure, dates,
                            cash_alias), dates


def break_units_matrix(spark: SparkSession, root: str, date=None, since=None,
                       cash_alias: str = pos.CUSTODIAN_CASH_ID,
                       tolerances: pos.Tolerances = pos.DEFAULT_TOLERANCES
                       ) -> DataFrame:
    """Zero-filled daily custodian unit totals for today's unit breaks."""
    return _matrix(spark, root, "units", date, since,
                   cash_alias, tolerances)[0]


def break_mv_matrix(spark: SparkSession, root: str, date=None, since=None,
                    cash_alias: str = pos.CUSTODIAN_CASH_ID,
                    tolerances: pos.Tolerances = pos.DEFAULT_TOLERANCES
                    ) -> DataFrame:
    """Zero-filled daily custodian MV totals for today's MV breaks."""
    return _matrix(spark, root, "mv", date, since,
                   cash_alias, tolerances)[0]


def break_matrix_wide(spark: SparkSession, root: str, measure: str = "units",
                      date=None, since=None,
                      cash_alias: str = pos.CUSTODIAN_CASH_ID) -> DataFrame:
    """The break matrix with one column per snapshot date, in date order."""
    long, dates = _matrix(spark, root, measure, date, since, cash_alias,
                          pos.DEFAULT_TOLERANCES)
    return brk.matrix_wide(long, measure, dates)


def daily_position_totals(spark: SparkSession, root: str) -> DataFrame:
    """Custodian units and MV per folder date, account and security."""
    return brk.position_totals(Lake(spark, root).custodian_lots)


def _multi_day_breaks(lake: Lake, cash_alias, tolerances) -> DataFrame:
    return pos.breaks_only(pos.multi_day_recon(
        lake.book_positions, lake.custodian_lots, lake.securities, cash_alias,
        tolerances))


def break_aging(spark: SparkSession, root: str,
                cash_alias: str = pos.CUSTODIAN_CASH_ID,
                tolerances: pos.Tolerances = pos.DEFAULT_TOLERANCES) -> DataFrame:
    """How many consecutive snapshot dates each open break has been open."""
    lake = Lake(spark, root)
    keys = brk.open_keys(_multi_day_breaks(lake, cash_alias, tolerances))
    return brk.break_aging(keys, brk.date_index(lake.custodian_lots))


def break_churn_daily(spark: SparkSession, root: str,
                      cash_alias: str = pos.CUSTODIAN_CASH_ID,
                      tolerances: pos.Tolerances = pos.DEFAULT_TOLERANCES
                      ) -> DataFrame:
    """Break keys opened, fixed and kept per snapshot date."""
    lake = Lake(spark, root)
    keys = brk.open_keys(_multi_day_breaks(lake, cash_alias, tolerances))
    return brk.break_churn(keys, brk.date_index(lake.custodian_lots))


def break_resolution_time(spark: SparkSession, root: str,
                          cash_alias: str = pos.CUSTODIAN_CASH_ID,
                          tolerances: pos.Tolerances = pos.DEFAULT_TOLERANCES
                          ) -> DataFrame:
    """Every fixed break with the dates it was open and for how many snapshots.

    Operations track how quickly breaks get resolved; this lists each run
    of consecutive breaking snapshot dates that ended before the last one.
    """
    lake = Lake(spark, root)
    keys = brk.open_keys(_multi_day_breaks(lake, cash_alias, tolerances))
    return brk.break_resolutions(keys, brk.date_index(lake.custodian_lots))


def position_day_changes(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change in custodian unit totals per account and security."""
    lake = Lake(spark, root)
    lots = lake.custodian_lots
    return brk.position_day_changes(brk.position_totals(lots),
                                    brk.date_index(lots))


def latest_custodian_snapshot(spark: SparkSession, root: str, n: int = 1
                              ) -> DataFrame:
    """Custodian rows of the n-th latest delivered snapshot date."""
    lots = Lake(spark, root).custodian_lots
    date = nth_latest_date(lots, "snapshot_date", n)
    if date is None:
        return lots.limit(0)
    return lots.filter(F.col("snapshot_date") == F.lit(date))


def snapshot_history_scan(spark: SparkSession, root: str, since=None
                          ) -> DataFrame:
    """Custodian transactions of every folder on or after a start date."""
    lake = Lake(spark, root)
    txns = lake.custodian_txns
    if since is None:
        since = resolve_since(resolve_today(txns))
    return (txns.filter(F.col("snapshot_date") >= F.lit(since))
            .select(F.col("snapshot_date").alias("source"), *txn.TXN_COLUMNS))


def new_break_transaction_summary(spark: SparkSession, root: str, date=None,
                                  since=None, previous=None,
                                  cash_alias: str = pos.CUSTODIAN_CASH_ID,
                                  tolerances: pos.Tolerances = pos.DEFAULT_TOLERANCES
                                  ) -> DataFrame:
    """Custodian activity since a start date behind each new break key."""
    lake = Lake(spark, root)
    today, keys = _new_break_keys(lake, date, previous, cash_alias, tolerances)
    since = resolve_since(today, since)
    # A transaction's current version lies in its latest folder, so folders
    # before the start date can't change what is counted.
    scoped = lake.custodian_txns.filter(F.col("snapshot_date") >= F.lit(since))
    current = brk.rows_for_keys(txn.current_transactions(scoped),
                                keys, "account_code", "security_id1")
    activity = txn.activity_by_key(current, since)
    k, a = keys.alias("k"), activity.alias("a")
    cond = (F.col("k.account_id").eqNullSafe(F.col("a.account_code"))
            & F.col("k.lookup_id").eqNullSafe(F.col("a.security_id1")))
    return k.join(a, cond, "left").select(
        F.col("k.account_id").alias("account_id"),
        F.col("k.security_id").alias("security_id"),
        F.coalesce(F.col("a.transactions"), F.lit(0)).cast("long").alias("transactions"),
        F.coalesce(F.col("a.net_quantity"), F.lit(0.0)).alias("net_quantity"),
        F.col("a.last_trade_date").alias("last_trade_date"))


def break_ledger(spark: SparkSession, root: str, out: str | None = None, dates=None,
                 cash_alias: str = pos.CUSTODIAN_CASH_ID,
                 tolerances: pos.Tolerances = pos.DEFAULT_TOLERANCES) -> DataFrame:
    """Every run of consecutive snapshots on which a key breaks, open or fixed.

    The ledger is kept in ``out`` (by default a fresh shared folder) together
    with each date's open keys. Only ``dates`` are reconciled, by default those
    that the ledger lacks; name a date again when it was delivered again. All
    changes show at once, so a run that stops midway leaves the last ledger.
    """
    lake, tables = Lake(spark, root), PartedTables(spark, out or shared_dir(spark, "break-ledger"))
    delivered = distinct_dates(lake.custodian_lots, "snapshot_date")
    days = "snapshot_date date"
    known = [r[0] for r in tables.read("dates", days).sort("snapshot_date").collect()]
    dates = sorted({as_date(d) for d in dates} if dates is not None else set(delivered) - set(known))
    if not dates:
        return tables.read("runs", ledger.RUNS)
    recon = pos.multi_day_recon(lake.book_positions, lake.custodian_lots, lake.securities, cash_alias,
                                tolerances, dates)
    keys = tables.stage("open", ledger.open_keys(pos.breaks_only(recon)), "snapshot_date", dates)
    if known and len(dates) == 1 and dates[0] > known[-1] and dates[0] in delivered:
        known.append(dates[0])
        latest = tables.read("runs", ledger.RUNS, [ledger.LATEST])
        runs = tables.stage("runs", ledger.advance_runs(latest, keys.rows, dates[0], known[-2]), "part", [ledger.LATEST])
    else:
        kept = set(tables.parts("open")) - set(map(str, dates))
        known = sorted((set(known) | set(dates)) & set(delivered))
        every = tables.read("open", ledger.OPEN_KEYS, kept).unionByName(keys.rows)
        runs = tables.stage("runs", ledger.build_runs(every, spark.createDataFrame([(d,) for d in known], days)),
                            "part", None)
    listed = spark.createDataFrame([(d,) for d in known], days).withColumn("part", F.lit("all"))
    tables.commit(keys, runs, tables.stage("dates", listed, "part", None))
    return tables.read("runs", ledger.RUNS)


def break_causes(spark: SparkSession, root: str,
                 cash_alias: str = pos.CUSTODIAN_CASH_ID,
                 tolerances: pos.Tolerances = pos.DEFAULT_TOLERANCES) -> DataFrame:
    """Which feed faults or cleaning rules, if any, each break comes from.

    All dates are reconciled once. Only the rows of breaks are then tried again
    with each possible cause undone.
    """
    lake = Lake(spark, root)
    keys = kept(_multi_day_breaks(lake, cash_alias, tolerances).select(*diagnosis.DATED_KEY).distinct(), "break-keys")
    book, lots = diagnosis.rows_of_breaks(keys, lake.book_positions, lake.custodian_lots, cash_alias)
    return diagnosis.break_causes(keys, kept(book, "book-of-breaks"), kept(lots, "lots-of-breaks"),
                                  lake.securities, cash_alias, tolerances)


def late_break_corrections(spark: SparkSession, root: str, out: str | None = None, cutoff_hour: int = 9,
                           cash_alias: str = pos.CUSTODIAN_CASH_ID,
                           tolerances: pos.Tolerances = pos.DEFAULT_TOLERANCES) -> DataFrame:
    """What the morning's break reports got wrong because lots came late.

    ``out`` (by default a fresh shared folder) gets each date's report as known
    at the cut-off, and a corrected one for each date that changed;
    :func:`break_reports` reads the latest of them. A later run leaves published
    reports as they are and only adds those of new dates. Only dates with late
    lots are reconciled a second time.
    """
    lake, tables = Lake(spark, root), PartedTables(spark, out or shared_dir(spark, "break-reports"))
    lots, known = lake.custodian_lots, diagnosis.known_at_cutoff(cutoff_hour)

    def report(rows: DataFrame, dates: list) -> DataFrame:
        return pos.breaks_only(pos.multi_day_recon(
            lake.book_positions, rows, lake.securities, cash_alias, tolerances, dates,
            folder_dates=spark.createDataFrame([(d,) for d in dates], "snapshot_date date")))

    done = tables.parts("dates")
    if new := [d for d in distinct_dates(lots, "snapshot_date") if str(d) not in done]:
        listed = spark.createDataFrame([(d,) for d in new], "snapshot_date date")
        tables.commit(tables.stage("published", report(lots.filter(known), new), "snapshot_date"),
                      tables.stage("dates", listed, "snapshot_date"))
    late = distinct_dates(lots.filter(~known), "snapshot_date")
    final = kept(report(lots, late), "final-breaks")
    wrong = tables.stage("corrections", diagnosis.report_corrections(
        tables.read("published", BREAK_REPORTS, late), final), "snapshot_date", None)
    changed = [as_date(d) for d in wrong.folders]
    tables.commit(wrong, tables.stage("corrected", final.filter(F.col("snapshot_date").isin(changed)),
                                      "snapshot_date", None))
    return wrong.rows


def break_reports(spark: SparkSession, out: str) -> DataFrame:
    """The latest break report of each date that :func:`late_break_corrections`
    wrote: the corrected one where there is one."""
    tables = PartedTables(spark, out)
    right = set(tables.parts("published")) - set(tables.parts("corrections"))
    return tables.read("published", BREAK_REPORTS, right).unionByName(tables.read("corrected", BREAK_REPORTS))
