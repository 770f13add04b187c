"""Daily position reconciliation: book against custodian, per position.

The plan is: clean the book export, consolidate custodian lots (summed per
date, account, security and price, so the custodian side is already
aggregated before any shuffle of the join), full outer join on
(date, account, security), attach security master attributes, then compute
differences and tolerance flags in one projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions import (
    NON_MARKETABLE_TYPES, RECON_LABELS, TRUE_PE_TYPES, classify_type,
    contains_not, round_half_even,
)
from ledgermatch.sources.schemas import RECON_COLUMNS

BOOK_CASH_ID = "USD"
# The custodian's identifier of US dollar cash.
CUSTODIAN_CASH_ID = "03B23496-1E71-4F15-261F-20095D3E77FC"

RECON_KEYS = ("position_date", "account_id", "security_id")
MEASURES = ("units", "mv", "price")


@dataclass(frozen=True)
class Tolerances:
    """Absolute tolerances per measure; a rounded diff below them is clean."""

    units: float = 0.10
    price: float = 0.01
    mv: float = 10.0
    places: int = 2

    def of(self, measure: str) -> float:
        return getattr(self, measure)


DEFAULT_TOLERANCES = Tolerances()


def exact_sum(c) -> F.Column:
    """Sum of doubles computed exactly in decimal and cast back.

    A double sum depends on the order rows arrive in, which changes with
    partitioning; near a tolerance that can flip a flag. Summing as
    decimals makes the result independent of the plan.
    """
    return F.sum(F.col(c).cast("decimal(38,10)")).cast("double")


def cash_at_par(book: DataFrame, cash_id: str = BOOK_CASH_ID) -> DataFrame:
    """Book cash is carried at par: its market value is its units."""
    return book.withColumn(
        "mv", F.when(F.col("instrument") == cash_id, F.col("units"))
        .otherwise(F.col("mv")))


def live_positions(book: DataFrame) -> DataFrame:
    """Live rows (``is_dead`` exactly 'f') of accounts without '_'."""
    return book.filter((F.col("is_dead") == "f")
                       & contains_not("account", "_"))


BOOK_COLUMNS = ("position_date", "account", "instrument", "scale", "units",
                "price", "mv")


def book_rows(book: DataFrame, date=None) -> DataFrame:
    """Cash at par, then live rows with a units or market value.

    Identical rows are still present; :func:`clean_book` drops them, and
    :func:`reconcile` drops them inside its join partitioning.
    """
    if date is not None:
        book = book.filter(F.col("position_date") == F.lit(date).cast("date"))
    book = live_positions(cash_at_par(book))
    book = book.dropna(how="all", subset=["units", "mv"])
    return book.select(*BOOK_COLUMNS)


def clean_book(book: DataFrame, date=None) -> DataFrame:
    """The book export as the reconciliation reads it.

    Cash at par first, then live rows with a units or market value, then
    identical rows once (over all seven columns, scale included).
    """
    return book_rows(book, date).distinct()


def alias_security(df: DataFrame, column: str, mapping: dict) -> DataFrame:
    """Replace whole security IDs by their aliases (exact text)."""
    expr = F.col(column)
    for src, dst in mapping.items():
        expr = F.when(F.col(column) == src, F.lit(dst)).otherwise(expr)
    return df.withColumn(column, expr)


def consolidate_lots(lots: DataFrame, cash_alias: str = CUSTODIAN_CASH_ID,
                     snapshot_date=None) -> DataFrame:
    """Custodian lots summed per date, account, security and price.

    A null price counts as 0, rows without a position date are dropped,
    every raw row counts and an all-null sum is 0. The custodian's cash ID
    then becomes the book's cash code.
    """
    if snapshot_date is not None:
        lots = lots.filter(
            F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))
    lots = (lots.filter(F.col("position_date").isNotNull())
            .withColumn("price", F.coalesce(F.col("price"), F.lit(0.0))))
    summed = (lots.groupBy("snapshot_date", "position_date", "account_code",
                           "security_id", "price")
              .agg(F.coalesce(exact_sum("current"), F.lit(0.0)).alias("units"),
                   F.coalesce(exact_sum("mv_local"), F.lit(0.0)).alias("mv")))
    return alias_security(summed, "security_id", {cash_alias: BOOK_CASH_ID})


def master_attributes(securities: DataFrame) -> DataFrame:
    """Distinct (id, name, symbol, type) rows of the security master."""
    return (securities.select("security_id", "security_name", "symbol",
                              "security_type_code")
            .dropna(how="all").distinct())


def _book_side(book: DataFrame) -> DataFrame:
    return book.select(
        F.col("position_date"), F.col("account").alias("account_id"),
        F.col("instrument").alias("security_id"), "scale",
        F.col("units").alias("units_book"), F.col("price").alias("price_book"),
        F.col("mv").alias("mv_book"))


def _custodian_side(consolidated: DataFrame) -> DataFrame:
    return consolidated.select(
        "snapshot_date", "position_date",
        F.col("account_code").alias("account_id"), "security_id",
        F.col("units").alias("units_custodian"),
        F.col("price").alias("price_custodian"),
        F.col("mv").alias("mv_custodian"))


def _null_standin(type_name: str) -> F.Column:
    """Stand-in for a null key part; a separate null flag keeps it exact."""
    return {"date": F.lit("1970-01-01").cast("date"),
            "string": F.lit("")}[type_name]


def _match_keys(df: DataFrame, keys) -> tuple[DataFrame, list[str]]:
    """Add null-safe match columns for ``keys``: value-or-stand-in and is-null.

    Equality on these columns is exactly null-safe equality on the keys,
    but as plain columns they let one hash partitioning serve both the
    de-duplication of a side and the join.
    """
    cols, names = {}, []
    for i, k in enumerate(keys):
        standin = _null_standin(df.schema[k].dataType.typeName())
        cols[f"_mk{i}"] = F.coalesce(F.col(k), standin)
        cols[f"_mn{i}"] = F.col(k).isNull()
        names += [f"_mk{i}", f"_mn{i}"]
    return df.withColumns(cols), names


def compare_positions(matched: DataFrame,
                      tolerances: Tolerances = DEFAULT_TOLERANCES) -> DataFrame:
    """Differences and flags of matched, classified positions.

    Missing measures count as 0; ``diff = round(|book - custodian|, 2)``
    and a measure reconciles when its diff is below the tolerance. Units
    and price are not compared for private assets (True PE and Non
    Marketable): their values and diffs are null and their flags true. Rows
    whose units and market values are all 0 or null are dropped.
    """
    measures = [f"{m}_{side}" for m in MEASURES for side in ("book", "custodian")]
    df = matched.fillna(0.0, subset=measures)
    out = {}
    for m in MEASURES:
        diff = round_half_even(F.abs(F.col(f"{m}_book") - F.col(f"{m}_custodian")),
                               tolerances.places)
        out[f"{m}_diff"] = diff
        out[f"{m}_reconciled"] = diff < F.lit(float(tolerances.of(m)))
    df = df.withColumns(out)
    private = F.col("category").isin(RECON_LABELS["non_marketable"],
                                     RECON_LABELS["pe"])
    exempt = {}
    for m in ("units", "price"):
        for suffix in ("book", "custodian", "diff"):
            c = f"{m}_{suffix}"
            exempt[c] = F.when(private, F.lit(None).cast("double")).otherwise(F.col(c))
        exempt[f"{m}_reconciled"] = F.when(private, F.lit(True)).otherwise(
            F.col(f"{m}_reconciled"))
    df = df.withColumns(exempt)
    keep = F.exists(
        F.array(*[F.col(c) for c in ("units_book", "units_custodian",
                                     "mv_book", "mv_custodian")]),
        lambda x: F.coalesce(x, F.lit(0.0)) != F.lit(0.0))
    return df.filter(keep)


def label_cash(df: DataFrame, cash_id: str = BOOK_CASH_ID) -> DataFrame:
    """Book cash always reads as US dollar cash, whatever the master says."""
    is_cash = F.col("security_id") == cash_id
    return df.withColumns({
        "security_name": F.when(is_cash, F.lit("US Dollar")).otherwise(F.col("security_name")),
        "security_type": F.when(is_cash, F.lit("ca")).otherwise(F.col("security_type")),
        "symbol": F.when(is_cash, F.lit("cash")).otherwise(F.col("symbol")),
    })


def reconcile(book: DataFrame, consolidated: DataFrame,
              securities: DataFrame,
              tolerances: Tolerances = DEFAULT_TOLERANCES,
              by_snapshot: bool = False) -> DataFrame:
    """Reconcile book rows with consolidated custodian lots.

    ``book`` holds rows as :func:`book_rows` gives them (or already
    de-duplicated ones); identical book rows and identical consolidated
    rows count once. With ``by_snapshot`` the book rows carry the snapshot
    date they belong to and the match includes it, so many snapshot dates
    reconcile in one job without mixing.
    """
    book = _book_side(book)
    if by_snapshot:
        book = book.withColumn("snapshot_date", F.col("position_date"))
    cust = _custodian_side(consolidated)
    keys = (("snapshot_date",) if by_snapshot else ()) + RECON_KEYS
    # Each side is hash-partitioned once on the null-safe match columns;
    # dropping identical rows and the full join then reuse that partitioning
    # instead of shuffling again. After consolidation a key holds a handful
    # of rows per side, so no partition is hot.
    book, match = _match_keys(book, keys)
    cust, _ = _match_keys(cust, keys)
    book = book.repartition(*match).distinct().drop("scale")
    cust = cust.repartition(*match).distinct()
    if not by_snapshot:
        cust = cust.drop("snapshot_date")
    b, c = book.alias("b"), cust.alias("c")
    cond = None
    for m in match:
        e = F.col(f"b.{m}") == F.col(f"c.{m}")
        cond = e if cond is None else cond & e
    joined = b.join(c, cond, "full").select(
        *[F.coalesce(F.col(f"b.{k}"), F.col(f"c.{k}")).alias(k) for k in keys],
        *[F.col(f"b.{m}_book") for m in MEASURES],
        *[F.col(f"c.{m}_custodian") for m in MEASURES])
    master = master_attributes(securities).withColumnRenamed(
        "security_type_code", "security_type")
    enriched = joined.join(master, "security_id", "left")
    enriched = label_cash(enriched)
    enriched = enriched.withColumn("category", classify_type("security_type"))
    compared = compare_positions(enriched, tolerances)
    cols = (("snapshot_date",) if by_snapshot else ()) + RECON_COLUMNS
    return compared.select(*cols)


def daily_recon(book: DataFrame, lots: DataFrame, securities: DataFrame,
                date, cash_alias: str = CUSTODIAN_CASH_ID,
                tolerances: Tolerances = DEFAULT_TOLERANCES) -> DataFrame:
    """Full reconciliation report of one snapshot date."""
    return reconcile(book_rows(book, date),
                     consolidate_lots(lots, cash_alias, snapshot_date=date),
                     securities, tolerances)


def multi_day_recon(book: DataFrame, lots: DataFrame, securities: DataFrame,
                    cash_alias: str = CUSTODIAN_CASH_ID,
                    tolerances: Tolerances = DEFAULT_TOLERANCES,
                    dates=None, folder_dates: DataFrame | None = None) -> DataFrame:
    """The daily reconciliation of every custodian snapshot date at once.

    Book rows are used only for dates that have a custodian folder; the
    set of folder dates is bounded by the calendar, so it is broadcast. Where
    ``lots`` are only some of the feed, ``folder_dates`` gives all its dates.
    """
    if dates is not None:
        dates = [F.lit(d).cast("date") for d in dates]
        lots = lots.filter(F.col("snapshot_date").isin(*dates))
        book = book.filter(F.col("position_date").isin(*dates))
    if folder_dates is None:
        folder_dates = lots.select("snapshot_date").distinct()
    folder_dates = folder_dates.withColumnRenamed("snapshot_date", "position_date")
    book_live = book_rows(book).join(F.broadcast(folder_dates),
                                     "position_date", "left_semi")
    return reconcile(book_live, consolidate_lots(lots, cash_alias), securities,
                     tolerances, by_snapshot=True)


def breaks_only(recon: DataFrame) -> DataFrame:
    """Rows failing units or market value; price alone is no break."""
    return (recon.filter(~(F.col("units_reconciled") & F.col("mv_reconciled")))
            .withColumn("reconciled", F.lit(False)))


# The tolerance groups of the asset categories, and what desks allow in each.
TOLERANCE_GROUPS = {"Cashlike": "cash", "Marketable": "marketable",
                    "Non Marketable": "private", "True PE": "private"}
GROUP_TOLERANCES = {"cash": Tolerances(0.01, 0.01, 0.01),
                    "marketable": Tolerances(0.10, 0.01, 10.0),
                    "private": Tolerances(0.10, 0.01, 50.0)}


def flag_by_group(recon: DataFrame, tolerances: dict[str, Tolerances] = GROUP_TOLERANCES
                  ) -> DataFrame:
    """Judge a reconciliation's differences again by each group's tolerances.

    A difference that was not compared (null) stays reconciled.
    """
    def by_group(value) -> F.Column:
        return F.coalesce(*[F.when(F.col("tolerance_group") == g, F.lit(value(t)))
                            for g, t in tolerances.items()])

    group = F.coalesce(*[F.when(F.col("category") == c, F.lit(g))
                         for c, g in TOLERANCE_GROUPS.items()])
    df = recon.withColumn("tolerance_group", group).withColumns({
        f"{m}_tolerance": by_group(lambda t, m=m: float(t.of(m))) for m in ("units", "price", "mv")})
    df = df.withColumns({f"{m}_reconciled": F.coalesce(
        F.col(f"{m}_diff") < F.col(f"{m}_tolerance"), F.lit(True)) for m in MEASURES})
    return df.withColumn("reconciled", F.col("units_reconciled") & F.col("mv_reconciled"))


def security_classification(securities: DataFrame) -> DataFrame:
    """Distinct master rows with their reconciliation asset category."""
    return (securities.select("security_id", "security_name", "symbol",
                              "security_type_code").distinct()
            .withColumn("category", classify_type("security_type_code")))


def security_master_conflicts(securities: DataFrame) -> DataFrame:
    """Securities whose master holds two or more differing rows."""
    attrs = [c for c in securities.columns if c != "security_id"]
    variants = (securities.groupBy(*securities.columns)
                .agg(F.count(F.lit(1)).alias("n")))
    all_null = None
    for c in attrs:
        e = F.col(c).isNull()
        all_null = e if all_null is None else all_null & e
    return (variants.groupBy("security_id")
            .agg(F.count(F.lit(1)).alias("variants"),
                 F.sum("n").alias("copies"),
                 F.bool_or(all_null).alias("all_null_variant"))
            .filter(F.col("variants") >= 2))


__all__ = [
    "BOOK_CASH_ID", "CUSTODIAN_CASH_ID", "Tolerances", "DEFAULT_TOLERANCES",
    "book_rows", "clean_book", "consolidate_lots", "daily_recon", "multi_day_recon",
    "breaks_only", "reconcile", "compare_positions", "NON_MARKETABLE_TYPES",
    "TRUE_PE_TYPES", "security_classification", "security_master_conflicts",
]
