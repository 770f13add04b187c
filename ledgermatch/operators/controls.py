"""Controls that hold several feeds against each other.

Both sides of a control are stacked and aggregated once on the shared key,
instead of being reduced apart and joined: one shuffle, after a partial
aggregation on every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgermatch.functions import round_half_even, safe_div
from ledgermatch.operators import market as mkt
from ledgermatch.operators import transactions as txn
from ledgermatch.operators.positions import (
    BOOK_CASH_ID, CUSTODIAN_CASH_ID, alias_security, book_rows, exact_sum,
)

# Cash legs by direction, as the book names them and as the custodian codes them.
BOOK_CASH_TYPES = {"in": ("deposit", "transfer-cash-in", "internal-transfer-cash-in"),
                   "out": ("withdrawal", "transfer-cash-out", "internal-transfer-cash-out")}
CUSTODIAN_CASH_CODES = {"in": ("dp",), "out": ("wd",)}
CASH_KEYS = ("account", "transfer_date", "direction", "currency", "amount")


def _direction(column: str, names: dict) -> F.Column:
    return F.coalesce(*[F.when(F.col(column).isin(*values), F.lit(direction))
                        for direction, values in names.items()])


def cash_transfer_gaps(transfers: DataFrame, entries: DataFrame) -> DataFrame:
    """Cash transfers that the book or the custodian lacks.

    Transfers and entries pair off within one account, date, direction,
    currency and amount; keys with as many of both are left out. Repeated
    rows of an ID count once.
    """
    book = transfers.filter("is_cancelled = 'f'").select(
        "account", F.col("trade_date").alias("transfer_date"),
        _direction("transaction_type", BOOK_CASH_TYPES).alias("direction"),
        F.col("transaction_currency").alias("currency"),
        F.abs("transaction_amount").alias("amount"), F.col("transaction_id").alias("_book"))
    custodian = entries.select(
        F.col("account_code").alias("account"), F.col("value_date").alias("transfer_date"),
        _direction("entry_code", CUSTODIAN_CASH_CODES).alias("direction"),
        "currency", F.abs("amount").alias("amount"), F.col("entry_id").alias("_custodian"))
    both = book.unionByName(custodian, allowMissingColumns=True).filter("direction IS NOT NULL")
    keys = both.groupBy(*CASH_KEYS).agg(
        F.array_sort(F.collect_set("_book")).alias("book_ids"),
        F.array_sort(F.collect_set("_custodian")).alias("custodian_ids"))
    counted = keys.withColumns({f"{side}_count": F.size(f"{side}_ids").cast("long")
                                for side in ("book", "custodian")})
    gap = F.col("book_count") - F.col("custodian_count")
    return counted.filter(gap != 0).select(
        *CASH_KEYS, "book_count", "custodian_count",
        F.when(gap < 0, "book").otherwise("custodian").alias("missing_side"),
        F.abs(gap).alias("missing"), "book_ids", "custodian_ids")


def unit_rollforward(lots: DataFrame, txns: DataFrame, securities: DataFrame) -> DataFrame:
    """Positions whose opening units and transactions don't give their closing
    units, from each snapshot date to the next.

    Every lot closes its own snapshot period and opens the next one; a
    transaction moves units in the period of its trade date. Cash is left out,
    as it moves by amount. The periods are bounded by the calendar and broadcast.
    """
    periods = snapshot_periods(lots)
    ends = periods.select("snapshot_date", F.explode(F.create_map(
        F.lit("opening"), F.col("opened"), F.lit("closing"), F.col("snapshot_date"))).alias("_role", "_date"))
    days = periods.select("snapshot_date", F.explode(F.sequence(
        F.date_add("opened", 1), F.col("snapshot_date"))).alias("_date"))

    held = lots.select(F.col("snapshot_date").alias("_date"), "account_code", "security_id",
                       F.col("current").alias("_units")).join(F.broadcast(ends), "_date")
    signed = (F.when(F.col("transaction_code").isin(*txn.UNIT_INFLOW_CODES), F.col("quantity"))
              .when(F.col("transaction_code").isin(*txn.UNIT_OUTFLOW_CODES), -F.col("quantity")))
    moved = (txn.current_transactions(txns).filter("security_id1 IS NOT NULL")
             .select(F.col("trade_date").alias("_date"), "account_code",
                     F.col("security_id1").alias("security_id"), signed.alias("_units"))
             .join(F.broadcast(days), "_date").withColumn("_role", F.lit("moved")))
    cash = securities.filter("security_type_code = 'ca'").select("security_id").distinct()
    parts = {role: F.when(F.col("_role") == role, F.col("_units")) for role in ("opening", "moved", "closing")}
    total = (held.unionByName(moved).join(cash, "security_id", "left_anti")
             .withColumns(parts).groupBy("snapshot_date", "account_code", "security_id")
             .agg(*[F.coalesce(exact_sum(role), F.lit(0.0)).alias(role) for role in parts]))
    total = total.withColumn("unexplained", F.col("closing") - F.col("opening") - F.col("moved"))
    return total.select("snapshot_date", "account_code", "security_id", *[
        round_half_even(c, 3).alias(f"{c}_units") for c in (*parts, "unexplained")]
    ).filter("unexplained_units != 0")


def snapshot_periods(lots: DataFrame) -> DataFrame:
    """Each snapshot date but the first, and the one before it (``opened``)."""
    dates = lots.select("snapshot_date").filter("snapshot_date IS NOT NULL").distinct()
    return dates.withColumn(
        "opened", F.lag("snapshot_date").over(Window.orderBy("snapshot_date"))).filter("opened IS NOT NULL")


def usd_rates(fx: DataFrame) -> DataFrame:
    """Units of each currency for a US dollar, on every calendar day."""
    return mkt.fx_rates_filled(fx, mkt.USD).select(
        F.col("rate_date").alias("snapshot_date"), F.col("foreign_name").alias("_currency"),
        F.col("rate").alias("_rate"))


def _in_usd(amount: str) -> F.Column:
    return safe_div(amount, F.when(F.col("_currency") == mkt.USD, 1.0).otherwise(F.col("_rate")))


def account_values(lots: DataFrame, securities: DataFrame, rates: DataFrame) -> DataFrame:
    """USD value (null if no lot has one) and unvalued lots per day and account."""
    currencies = securities.groupBy("security_id").agg(F.min("currency").alias("_currency"))
    valued = (lots.select("snapshot_date", "account_code", "security_id", "mv_local")
              .join(currencies, "security_id", "left")
              .join(F.broadcast(rates), ["snapshot_date", "_currency"], "left"))
    return (valued.withColumn("_usd", _in_usd("mv_local")).groupBy("snapshot_date", "account_code")
            .agg(F.sum("_usd").alias("_usd"), F.count_if(F.col("_usd").isNull()).alias("_unvalued")))


def account_performance(lots: DataFrame, txns: DataFrame, securities: DataFrame, fx: DataFrame) -> DataFrame:
    """Each account's gain and return from one snapshot date to the next.

    The gain is what the value changed by beyond the money and securities moved
    in or out, so income and fees stay in it. Flows without a rate are only
    counted. A return needs a dollar or more to start from; returns are linked
    over the account's dates. All values are rounded at the end.
    """
    periods, rates = snapshot_periods(lots), usd_rates(fx)
    ends = periods.select(F.col("snapshot_date").alias("_closed"), F.explode(F.create_map(
        F.lit("opening"), F.col("opened"), F.lit("closing"), F.col("snapshot_date"))).alias("_role", "snapshot_date"))
    days = periods.select(F.col("snapshot_date").alias("_closed"), F.explode(F.sequence(
        F.date_add("opened", 1), F.col("snapshot_date"))).alias("snapshot_date"))

    held = (account_values(lots, securities, rates).join(F.broadcast(ends), "snapshot_date")
            .select("_closed", "account_code", "_role", "_usd"))
    inflow = F.col("transaction_code").isin(*txn.VALUE_INFLOW_CODES)
    moves = txn.current_transactions(txns).filter(
        inflow | F.col("transaction_code").isin(*txn.VALUE_OUTFLOW_CODES)).select(
        F.col("trade_date").alias("snapshot_date"), "account_code", F.col("currency").alias("_currency"),
        F.when(inflow, F.abs("amount")).otherwise(-F.abs("amount")).alias("_amount"))
    flows = (moves.join(F.broadcast(days), "snapshot_date")
             .join(F.broadcast(rates), ["snapshot_date", "_currency"], "left")
             .select("_closed", "account_code", F.lit("flows").alias("_role"), _in_usd("_amount").alias("_usd")))

    def total(role: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("_role") == role, F.col("_usd"))), F.lit(0.0)).alias(role)

    daily = held.unionByName(flows).groupBy(F.col("_closed").alias("snapshot_date"), "account_code").agg(
        total("opening"), total("flows"), total("closing"),
        F.count_if((F.col("_role") == "flows") & F.col("_usd").isNull()).alias("unvalued_flows"))
    invested = F.col("opening") + F.col("flows")
    so_far = (Window.partitionBy("account_code").orderBy("snapshot_date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    growth = F.product(F.coalesce(F.col("_return") + 1, F.lit(1.0))).over(so_far)
    linked = (daily.withColumn("gain", F.col("closing") - invested)
              .withColumn("_return", F.when(invested >= 1, F.col("gain") / invested))
              .withColumn("_linked", F.when(F.count("_return").over(so_far) > 0, growth - 1)))
    return linked.select(
        "snapshot_date", "account_code", round_half_even("opening", 2).alias("opening_usd"),
        round_half_even("flows", 2).alias("net_flows_usd"), round_half_even("closing", 2).alias("closing_usd"),
        round_half_even("gain", 2).alias("gain_usd"), round_half_even("_return", 6).alias("daily_return"),
        round_half_even("_linked", 6).alias("linked_return"), "unvalued_flows")


def household_assets(lots: DataFrame, securities: DataFrame, fx: DataFrame,
                     accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Custodian market value per day and household, in USD and CAD.

    A lot without a value, currency or rate counts as unvalued. An account in
    several households counts fully in each, one in none under null. Lots are
    summed per day and account before households come in.
    """
    filled = usd_rates(fx)
    by_account = account_values(lots, securities, filled)
    households = (accounts.select("account_code", F.col("client_code").alias("client_id"))
                  .join(clients, "client_id").filter("household_id IS NOT NULL")
                  .select("account_code", "household_id").distinct())
    cad = filled.filter(F.col("_currency") == mkt.CAD).select("snapshot_date", F.col("_rate").alias("_cad"))
    return (by_account.join(households, "account_code", "left")
            .groupBy("snapshot_date", "household_id")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.coalesce(F.sum("_usd"), F.lit(0.0)).alias("value_usd"),
                 F.sum("_unvalued").alias("unvalued_lots"))
            .join(F.broadcast(cad), "snapshot_date", "left")
            .select("snapshot_date", "household_id", "accounts", "value_usd",
                    (F.col("value_usd") * F.col("_cad")).alias("value_cad"), "unvalued_lots"))


def price_disagreements(lots: DataFrame, book: DataFrame, prices: DataFrame,
                        cash_alias: str = CUSTODIAN_CASH_ID, least: float = 0.01) -> DataFrame:
    """Securities that book, custodian and market price apart on a snapshot date.

    Prices are compared by their extremes, so repeated lots or positions
    change nothing. The snapshot dates are bounded by the calendar.
    """
    keys = ("price_date", "security_id")
    dates = lots.select(F.col("snapshot_date").alias("price_date")).distinct()
    custodian = lots.select(F.col("snapshot_date").alias("price_date"), "security_id",
                            F.col("account_code").alias("_account"), F.col("price").alias("custodian"))
    live = book_rows(book).select(
        F.col("position_date").alias("price_date"), F.col("instrument").alias("security_id"),
        F.col("account").alias("_account"), F.col("price").alias("book")
    ).join(F.broadcast(dates), "price_date", "left_semi")
    held = alias_security(custodian.unionByName(live, allowMissingColumns=True),
                          "security_id", {cash_alias: BOOK_CASH_ID})
    ranges = held.groupBy(*keys).agg(
        *[f(side).alias(f"{side}_{name}") for side in ("custodian", "book")
          for name, f in (("low", F.min), ("high", F.max))],
        F.count_distinct("_account").alias("accounts"))
    market = mkt.mean_daily_price(alias_security(prices, "firm_provided_key", {cash_alias: BOOK_CASH_ID})).select(
        "price_date", F.col("firm_provided_key").alias("security_id"), F.col("close").alias("market_close"))
    spread = (F.greatest("custodian_high", "book_high", "market_close")
              - F.least("custodian_low", "book_low", "market_close"))
    return (ranges.join(market, list(keys), "left")
            .withColumn("spread", round_half_even(spread, 2)).filter(F.col("spread") >= least)
            .select(*keys, "custodian_low", "custodian_high", "book_low", "book_high",
                    "market_close", "spread", "accounts"))
