"""SQL statements of what the jobs return, used to test them.

Each ``<job>.sql`` file states one job's result in plain SQL over the raw
feeds (registered as views under their own names), with the job's default
parameters: today is the latest custodian snapshot date, the previous day
the snapshot before it, and history starts 14 days before today. Files
starting with ``_`` are shared parts, put in place of ``{NAME}`` markers.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(__file__)

TODAY = "(SELECT max(snapshot_date) FROM custodian_lots)"
PREVIOUS = (f"(SELECT max(snapshot_date) FROM custodian_lots "
            f"WHERE snapshot_date < {TODAY})")
SINCE = f"(CAST({TODAY} - INTERVAL 14 DAY AS DATE))"
WHATIF_INPUT = ("SELECT * REPLACE (abs(coalesce(mv_book, 0) - coalesce(mv_custodian, 0))"
                " < 50 AS mv_reconciled) FROM ({RECON_TODAY}) wi")


def _read(name: str) -> str:
    with open(os.path.join(HERE, f"{name}.sql")) as fh:
        return fh.read()


def _transfer_values(base: str) -> str:
    """The transfer valuation for one base; conversion directions follow it."""
    sql = _read("_transfer_values")
    pv_cad, pv_usd = ("pv", "pv / nullif(xr, 0)") if base == "USD" else ("pv", "pv * xr")
    usd_sec_cad = "pv * xr" if base == "USD" else "pv / nullif(xr, 0)"
    px_cad = (f"(CASE WHEN security_currency = 'CAD' THEN {pv_cad} "
              f"WHEN security_currency = 'USD' THEN {usd_sec_cad} END)")
    px_usd = (f"(CASE WHEN security_currency = 'CAD' THEN {pv_usd} "
              f"WHEN security_currency = 'USD' THEN pv END)")
    tab_cad, tab_usd = (("in_base * xr", "in_base") if base == "USD"
                        else ("in_base", "in_base * xr"))
    other = "CAD" if base == "USD" else "USD"
    for k, v in {"{BASE}": base, "{OTHER}": other, "{PX_CAD}": px_cad,
                 "{PX_USD}": px_usd, "{TAB_CAD}": tab_cad, "{TAB_USD}": tab_usd}.items():
        sql = sql.replace(k, v)
    return sql


def _recon_of(book: str = "book_positions", lots: str = "custodian_lots") -> str:
    """The reconciliation of all dates over changed book or custodian rows.

    The dates stay those of the whole custodian feed.
    """
    sql = _read("_recon_all")
    for table, rows, place in (("book_positions", book, "\n        WHERE position_date IN"),
                               ("custodian_lots", lots, "\n    WHERE position_date IS NOT NULL")):
        assert f"FROM {table}{place}" in sql
        sql = sql.replace(f"FROM {table}{place}", f"FROM ({'SELECT * FROM ' + rows if ' ' not in rows else rows}) r{place}")
    return sql


def _parts() -> dict[str, str]:
    recon = _read("_recon")
    today = recon.replace("{DATE}", TODAY)
    previous = recon.replace("{DATE}", PREVIOUS)
    breaks = ("SELECT *, false AS reconciled FROM ({}) rb "
              "WHERE NOT (units_reconciled AND mv_reconciled)")
    recon_all = _read("_recon_all")
    return {
        "RECON_TODAY": today,
        "RECON_PREVIOUS": previous,
        "RECON_ALL": recon_all,
        "BREAKS_TODAY": breaks.format(today),
        "BREAKS_PREVIOUS": breaks.format(previous),
        "BREAKS_ALL": breaks.format(recon_all),
        "BREAKS_KNOWN": breaks.format(_recon_of(lots=(
            "SELECT * FROM custodian_lots WHERE loaded_at <= CAST(snapshot_date AS TIMESTAMP) + INTERVAL 9 HOUR"))),
        "BREAKS_IF_LIVE": breaks.format(_recon_of(book="SELECT * REPLACE ('f' AS is_dead) FROM book_positions")),
        "BREAKS_IF_WHOLE": breaks.format(_recon_of(book=(
            "SELECT * REPLACE (split_part(account, '_', 1) AS account) FROM book_positions"))),
        "BREAKS_IF_DATED": breaks.format(_recon_of(lots=(
            "SELECT * REPLACE (snapshot_date AS position_date) FROM custodian_lots"))),
        "BREAKS_IF_ONCE": breaks.format(_recon_of(lots="SELECT DISTINCT * FROM custodian_lots")),
        "BREAKS_IF_PRICED": breaks.format(_recon_of(lots=(
            "SELECT * REPLACE (max(price) OVER (PARTITION BY snapshot_date, account_code, security_id) AS price) "
            "FROM custodian_lots"))),
        "NEW_BREAK_KEYS": _read("_new_break_keys"),
        "OPEN_KEYS": _read("_open_keys"),
        "CURRENT_TXNS": _read("_current_txns"),
        "ENVIRONMENT_RECON": _read("_environment_recon"),
        "NAV_REGRESSION": _read("_nav_regression"),
        "SUMMARY_GRID": _read("_summary_grid"),
        "SUMMARY_JOINED": _read("_summary_joined"),
        "SUMMARY_JOINED_WHATIF": _read("_summary_joined").replace(
            "{SUMMARY_GRID}", _read("_summary_grid").replace(
                "{GRID_INPUT}", WHATIF_INPUT)),
        "GRID_INPUT": "SELECT * FROM ({RECON_TODAY}) gi",
        "LIVE_BOOK": _read("live_book_positions"),
        "FX_FILLED": _read("_fx_filled"),
        "DAILY_PRICES": _read("_daily_prices"),
        "PRICES_FILLED": _read("_prices_filled"),
        "TRANSFER_VALUES_USD": _transfer_values("USD"),
        "TRANSFER_VALUES_CAD": _transfer_values("CAD"),
        "TODAY": TODAY,
        "PREVIOUS": PREVIOUS,
        "SINCE": SINCE,
    }


def statement(name: str) -> str:
    """The SQL of one job, with shared parts put in place."""
    sql = _read(name)
    parts = _parts()
    for _ in range(10):
        before = sql
        for key, value in parts.items():
            sql = sql.replace("{" + key + "}", value)
        if sql == before:
            break
    return sql


def statements() -> dict[str, str]:
    return {f[:-4]: statement(f[:-4]) for f in sorted(os.listdir(HERE))
            if f.endswith(".sql") and not f.startswith("_")}
