"""Control jobs that hold the feeds of a lake folder against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.operators import controls
from ledgermatch.operators.positions import CUSTODIAN_CASH_ID
from ledgermatch.sources.tables import Lake


def transfer_cash_recon(spark: SparkSession, root: str) -> DataFrame:
    """Cash transfers that either the book or the custodian lacks."""
    lake = Lake(spark, root)
    return controls.cash_transfer_gaps(lake.book_transfers, lake.custodian_cash)


def position_rollforward(spark: SparkSession, root: str) -> DataFrame:
    """Changes of custodian units between snapshots that no transaction explains."""
    lake = Lake(spark, root)
    return controls.unit_rollforward(lake.custodian_lots, lake.custodian_txns, lake.securities)


def household_assets_daily(spark: SparkSession, root: str) -> DataFrame:
    """Assets under custody per household and day in USD and CAD."""
    lake = Lake(spark, root)
    return controls.household_assets(lake.custodian_lots, lake.securities, lake.fx_rates,
                                     lake.accounts, lake.client_households)


def account_daily_performance(spark: SparkSession, root: str) -> DataFrame:
    """Each account's gain and return between snapshots, from custodian data alone."""
    lake = Lake(spark, root)
    return controls.account_performance(lake.custodian_lots, lake.custodian_txns, lake.securities, lake.fx_rates)


def security_price_disagreements(spark: SparkSession, root: str,
                                 cash_alias: str = CUSTODIAN_CASH_ID) -> DataFrame:
    """Securities that book, custodian and market data price differently."""
    lake = Lake(spark, root)
    return controls.price_disagreements(lake.custodian_lots, lake.book_positions,
                                        lake.market_prices, cash_alias)
