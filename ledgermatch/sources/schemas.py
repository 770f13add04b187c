"""Declared schemas of every feed the library reads.

Feeds are always read with these schemas, never inferred, so a drifting
upstream file fails loudly instead of silently changing types.
"""

from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, D, F, TS, L, I = (StringType(), DateType(), DoubleType(), TimestampType(),
                     LongType(), IntegerType())

BOOK_POSITIONS = _schema(
    ("position_date", D), ("account", S), ("instrument", S), ("scale", F),
    ("units", F), ("price", F), ("mv", F), ("is_dead", S))

CUSTODIAN_LOTS = _schema(
    ("snapshot_date", D), ("position_date", D), ("account_code", S),
    ("security_id", S), ("current", F), ("price", F), ("mv_local", F),
    ("loaded_at", TS))

SECURITIES = _schema(
    ("security_id", S), ("security_name", S), ("symbol", S),
    ("security_type_code", S), ("currency", S), ("uom", F))

ACCOUNTS = _schema(
    ("account_code", S), ("account_name", S), ("custodian_name", S),
    ("client_code", S), ("account_type", S), ("opened_on", D))

CLIENT_HOUSEHOLDS = _schema(
    ("client_id", S), ("household_id", S), ("client_name", S))

CUSTODIAN_TXNS = _schema(
    ("snapshot_date", D), ("transaction_guid", S), ("account_code", S),
    ("security_id1", S), ("transaction_code", S), ("trade_date", D),
    ("settle_date", D), ("quantity", F), ("amount", F), ("currency", S),
    ("description", S))

MAPPED_TXNS = _schema(
    ("origin_id", S), ("custodian_account_id", S), ("transaction_type", S),
    ("trade_date", D), ("amount", F), ("mapped_at", TS))

NAV_METRICS = ("net_deposits", "net_additions", "gain", "fees", "expenses",
               "market_value_eop", "total_return")

NAV_SERIES = _schema(
    ("environment", S), ("level", S), ("entity_id", S), ("period_end", D),
    *[(m, F) for m in NAV_METRICS])

API_RESPONSES = _schema(
    ("response_id", L), ("endpoint", S), ("level", S), ("entity_id", S),
    ("firm_provided_key", S), ("page_offset", L), ("http_status", I),
    ("received_at", TS), ("request_json", S), ("body", S))

MARKET_PRICES = _schema(
    ("firm_provided_key", S), ("price_date", D), ("close", F), ("source", S))

FX_RATES = _schema(
    ("rate_date", D), ("base_name", S), ("foreign_name", S), ("close", F))

BOOK_TRANSFERS = _schema(
    ("transaction_id", L), ("account", S), ("trade_date", D), ("security", S),
    ("is_cancelled", S), ("transaction_type", S), ("transaction_currency", S),
    ("transaction_amount", F), ("transaction_quantity", F),
    ("trade_fx_rate", F), ("market_value_in_transaction_currency", F),
    ("description", S))

CUSTODIAN_CASH = _schema(
    ("entry_id", L), ("account_code", S), ("value_date", D), ("entry_code", S),
    ("currency", S), ("amount", F))

FEE_SCHEDULES = _schema(
    ("tier_id", L), ("account_code", S), ("schedule_name", S), ("valid_from", D),
    ("lower_bound", F), ("annual_rate", F))

FEEDS = {
    "book_positions": BOOK_POSITIONS,
    "custodian_lots": CUSTODIAN_LOTS,
    "securities": SECURITIES,
    "accounts": ACCOUNTS,
    "client_households": CLIENT_HOUSEHOLDS,
    "custodian_txns": CUSTODIAN_TXNS,
    "mapped_txns": MAPPED_TXNS,
    "nav_series": NAV_SERIES,
    "api_responses": API_RESPONSES,
    "market_prices": MARKET_PRICES,
    "fx_rates": FX_RATES,
    "book_transfers": BOOK_TRANSFERS,
    "custodian_cash": CUSTODIAN_CASH,
    "fee_schedules": FEE_SCHEDULES,
}

# Columns of the position reconciliation report, in report order.
RECON_COLUMNS = (
    "position_date", "account_id", "security_id", "security_name", "symbol",
    "security_type", "category",
    "units_book", "units_custodian", "units_diff", "units_reconciled",
    "mv_book", "mv_custodian", "mv_diff", "mv_reconciled",
    "price_book", "price_custodian", "price_diff", "price_reconciled",
)

__all__ = ["FEEDS", "RECON_COLUMNS", "NAV_METRICS", "BooleanType"]
