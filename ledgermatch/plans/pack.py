"""Reports of one day, written as named CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.operators import breaks as brk
from ledgermatch.operators import compare as cmp
from ledgermatch.operators import positions as pos
from ledgermatch.operators import summary as summ
from ledgermatch.plans import audit, breaks, nav, recon, summary, transfers
from ledgermatch.plans.common import resolve_previous, resolve_since, resolve_today
from ledgermatch.session import kept, shared_dir
from ledgermatch.sources.sinks import write_report
from ledgermatch.sources.tables import Lake

POSITION = ("account_id", "security_id")
BREAK = ("account_id", "category", "units_diff", "security_name", "security_id")
LEVELS = ("account", "client", "household")


def daily_report_pack(spark: SparkSession, root: str, date=None, since=None,
                      out: str | None = None) -> DataFrame:
    """Write a day's reports to ``out`` and list them with their row counts.

    Every report is a folder ``<report>/<date>`` of sorted CSV parts with a
    header, so running a date again replaces only that date's. Break matrices
    have one column for each snapshot date. The transaction audit is written
    only if it has rows; all others also when empty. The day and the snapshot
    before it are reconciled once, and all reports follow from that. ``out``
    defaults to a fresh shared folder.
    """
    lake = Lake(spark, root)
    date = resolve_today(lake.custodian_lots, date)
    since, before = resolve_since(date, since), resolve_previous(lake.custodian_lots, date)
    positions = kept(recon.daily_position_recon(spark, root, date), "day-recon")
    found = pos.breaks_only(positions)
    earlier = found.limit(0) if before is None else kept(recon.daily_recon_breaks(spark, root, before), "day-before")
    new = brk.new_breaks(found, earlier)
    keys = kept(brk.custodian_lookup_keys(brk.break_keys(new), pos.CUSTODIAN_CASH_ID), "new-break-keys")
    counts = kept(summary.counts_with_hierarchy(lake, positions), "day-counts")

    def wide(measure: str) -> DataFrame:
        matrix, dates = breaks.matrix_of(lake, found, measure, since)
        return brk.matrix_wide(matrix, measure, dates)

    reports = {
        "daily_position_recon": (positions, POSITION),
        "daily_recon_breaks": (found, BREAK),
        "daily_new_breaks": (new, BREAK),
        "daily_fixed_breaks": (brk.fixed_breaks(found, earlier), BREAK),
        "break_transaction_history": (breaks.transactions_behind(lake, keys, since),
                                      ("account_code", "security_id1", "source")),
        "break_position_history": (breaks.positions_behind(lake, keys, since),
                                   ("account_code", "security_id", "source")),
        "break_units_matrix": (wide("units"), POSITION),
        "break_mv_matrix": (wide("mv"), POSITION),
        "recon_summary_by_account": (summ.rollup_by_account(counts), ()),
        "recon_summary_by_client": (summ.rollup_by_client(counts), ()),
        "recon_summary_by_household": (summ.rollup_by_household(counts), ()),
        "mapped_transaction_audit": (audit.mapped_transaction_audit(spark, root), ()),
    }
    return write_reports(spark, reports, date, out or shared_dir(spark, "reports"),
                         skip_empty=("mapped_transaction_audit",))


def comparison_report_pack(spark: SparkSession, root: str, date=None, out: str | None = None,
                           base: str = "production", target: str = "staging",
                           candidate: str = "candidate") -> DataFrame:
    """Write the NAV comparisons between environments and the transfer values.

    Files are laid out and listed as those of :func:`daily_report_pack`. There
    is one comparison with ``target`` for each level, and the regression of
    ``candidate``; both are named by the environments.
    """
    date = resolve_today(Lake(spark, root).custodian_lots, date)
    regression = kept(nav.nav_regression(spark, root, base=base, target=candidate), "nav-regression")
    reports = {f"environment_recon_{base}_{target}_{level}": (
        nav.environment_recon(spark, root, level, base, target), ("entity_id", "period_end")) for level in LEVELS}
    reports |= {
        f"nav_regression_{base}_{candidate}": (regression, ("period_end", "entity_id")),
        f"nav_regression_unreconciled_{base}_{candidate}": (
            cmp.any_unreconciled(regression), ("period_end", "entity_id")),
        "transfer_values_usd": (kept(transfers.transfer_values_usd(spark, root), "values"), ("trade_date", "transaction_id")),
        "transfer_values_cad": (kept(transfers.transfer_values_cad(spark, root), "values"), ("trade_date", "transaction_id")),
    }
    return write_reports(spark, reports, date, out or shared_dir(spark, "reports"))


def write_reports(spark: SparkSession, reports: dict, date, out: str, skip_empty=()) -> DataFrame:
    """Write each report, given with its order, to ``<out>/<report>/<date>``
    and count its rows there; those in ``skip_empty`` only if they have any."""
    written = []
    for name, (report, order) in reports.items():
        path = f"{out.rstrip('/')}/{name}/{date}"
        if write_report(report, path, order, skip_empty=name in skip_empty):
            rows = spark.read.schema(report.schema).csv(path, header=True, multiLine=True, escape='"')
            written.append((name, date, rows.count()))
    return spark.createDataFrame(written, "report string, report_date date, row_count bigint")
