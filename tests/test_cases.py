"""Hand-worked cases on small rows built by the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgermatch.functions import drop_suffix, round_half_even
from ledgermatch.operators import breaks as brk
from ledgermatch.operators import compare as cmp
from ledgermatch.operators import positions as pos
from ledgermatch.operators import summary as summ
from ledgermatch.operators import transactions as txn
from ledgermatch.sources import schemas

D = dt.date(2024, 1, 2)
CASH = pos.CUSTODIAN_CASH_ID


def frame(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def test_round_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(9.995,), (0.125,), (0.096,), (2.675,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    # 2.675 * 100 is exactly 267.5 in binary, so half-even rounding gives 2.68.
    assert got == [9.99, 0.12, 0.1, 2.68]


def test_drop_suffix(spark):
    df = spark.createDataFrame([("G1-1",), ("ab",), ("a",), (None,)], "s string")
    assert [r[0] for r in df.select(drop_suffix("s")).collect()] == ["G1", "", "", None]


@pytest.fixture
def recon_case(spark):
    book = frame(spark, schemas.BOOK_POSITIONS, [
        (D, "A1", "EQ1", 1.0, 100.0, 10.0, 1000.0, "f"),
        (D, "A1", "EQ2", 1.0, 100.096, 10.0, 1000.96, "f"),
        (D, "A1", "EQ3", 1.0, 10.0, 5.02, 50.2, "f"),
        (D, "A1", "EQ4", 1.0, 5.0, 20.0, 100.0, "f"),
        (D, "A1", "EQ5", 1.0, 10.0, 10.0, 100.0, "f"),
        (D, "A1", "PE1", 1.0, 1.0, 500.0, 500.0, "f"),
        (D, "A1", "PE2", 1.0, 3.0, 0.0, 0.0, "f"),
        (D, "A1", "USD", 1.0, 250.0, 1.0, 0.0, "f"),
        (D, "A1", "EQ1", 1.0, 100.0, 10.0, 1000.0, "t"),
        (D, "A1_X", "EQ1", 1.0, 100.0, 10.0, 1000.0, "f"),
        (D, "A1", "EQ9", 1.0, None, 1.0, None, "f"),
    ])
    t = dt.datetime(2024, 1, 2, 6, 0)
    lots = frame(spark, schemas.CUSTODIAN_LOTS, [
        (D, D, "A1", "EQ1", 60.0, 10.0, 600.0, t),
        (D, D, "A1", "EQ1", 40.0, 10.0, 400.0, t),
        (D, D, "A1", "EQ2", 100.0, 10.0, 1000.0, t),
        (D, D, "A1", "EQ3", 10.0, 5.0, 50.0, t),
        (D, D, "A1", "EQ5", 4.0, 10.0, 40.0, t),
        (D, D, "A1", "EQ5", 6.0, 11.0, 66.0, t),
        (D, D, "A1", "PE1", 500.0, 1.0, 505.0, t),
        (D, D, "A1", CASH, 250.0, 1.0, 250.0, t),
        (D, None, "A1", "EQ1", 1.0, 1.0, 1.0, t),
    ])
    master = frame(spark, schemas.SECURITIES, [
        ("EQ1", "Eq 1", "E1", "cs", "USD", 1.0), ("EQ2", "Eq 2", "E2", "cs", "USD", 1.0),
        ("EQ3", "Eq 3", "E3", "cs", "USD", 1.0), ("EQ5", "Eq 5", "E5", "cs", "USD", 1.0),
        ("PE1", "PE 1", "P1", "pe", "USD", 1.0), ("PE2", "PE 2", "P2", "pe", "USD", 1.0),
        (CASH, "US DOLLAR CASH", "USD", "ca", "USD", 1.0),
    ])
    return book, lots, master


def test_daily_recon_hand_case(recon_case):
    book, lots, master = recon_case
    recon = pos.daily_recon(book, lots, master, D)
    rows = {(r.security_id, r.units_custodian): r for r in recon.collect()}
    assert len(rows) == 8
    assert rows[("EQ1", 100.0)].units_reconciled and rows[("EQ1", 100.0)].mv_reconciled
    eq2 = rows[("EQ2", 100.0)]
    assert eq2.units_diff == 0.1 and not eq2.units_reconciled
    eq3 = rows[("EQ3", 10.0)]
    assert not eq3.price_reconciled and eq3.units_reconciled and eq3.mv_reconciled
    eq4 = rows[("EQ4", 0.0)]
    assert eq4.category == "Marketable" and (eq4.units_diff, eq4.price_diff, eq4.mv_diff) == (5.0, 20.0, 100.0)
    assert {rows[("EQ5", 4.0)].units_diff, rows[("EQ5", 6.0)].units_diff} == {6.0, 4.0}
    pe1 = [r for (s, _), r in rows.items() if s == "PE1"][0]
    assert pe1.units_book is None and pe1.price_diff is None
    assert pe1.units_reconciled and pe1.price_reconciled and pe1.mv_diff == 5.0 and pe1.mv_reconciled
    usd = rows[("USD", 250.0)]
    assert usd.mv_book == 250.0 and usd.category == "Cashlike"
    assert (usd.security_name, usd.symbol, usd.security_type) == ("US Dollar", "cash", "ca")
    assert usd.mv_reconciled and usd.units_reconciled
    breaks = pos.breaks_only(recon).collect()
    assert sorted(r.security_id for r in breaks) == ["EQ2", "EQ4", "EQ5", "EQ5"]
    assert all(r.reconciled is False for r in breaks)


def test_recon_matches_null_keys_and_keeps_scale_variants(spark):
    t = dt.datetime(2024, 1, 2, 6, 0)
    book = frame(spark, schemas.BOOK_POSITIONS, [
        (D, None, "EQ1", 1.0, 10.0, 1.0, 10.0, "f"),
        (D, "A1", None, 1.0, 7.0, 1.0, 7.0, "f"),
        # Two rows differing only in scale both stay; the repeat goes.
        (D, "A2", "EQ1", 1.0, 3.0, 1.0, 3.0, "f"),
        (D, "A2", "EQ1", 2.0, 3.0, 1.0, 3.0, "f"),
        (D, "A2", "EQ1", 2.0, 3.0, 1.0, 3.0, "f"),
    ])
    lots = frame(spark, schemas.CUSTODIAN_LOTS, [
        (D, D, None, "EQ1", 10.0, 1.0, 10.0, t),
        (D, D, "A1", None, 7.0, 1.0, 7.0, t),
        (D, D, "A2", "EQ1", 3.0, 1.0, 3.0, t),
    ])
    master = frame(spark, schemas.SECURITIES, [("EQ1", "Eq 1", "E1", "cs", "USD", 1.0)])
    rows = pos.daily_recon(book, lots, master, D).collect()
    null_account = [r for r in rows if r.account_id is None]
    null_security = [r for r in rows if r.security_id is None]
    assert [(r.units_book, r.units_custodian) for r in null_account] == [(10.0, 10.0)]
    assert [(r.units_book, r.units_custodian) for r in null_security] == [(7.0, 7.0)]
    a2 = [r for r in rows if r.account_id == "A2"]
    assert [(r.units_book, r.units_custodian) for r in a2] == [(3.0, 3.0), (3.0, 3.0)]


def test_new_and_fixed_breaks_keep_multiplicity(spark):
    cols = "account_id string, security_id string, v int"
    prev = spark.createDataFrame([("A1", "S1", 1), ("A1", "S2", 2), (None, "S4", 3)], cols)
    cur = spark.createDataFrame([("A1", "S2", 4), ("A2", "S3", 5), ("A2", "S3", 6),
                                 (None, "S4", 7)], cols)
    new = sorted(r.v for r in brk.new_breaks(cur, prev).collect())
    fixed = sorted(r.v for r in brk.fixed_breaks(cur, prev).collect())
    assert new == [5, 6]
    assert fixed == [1]


def test_break_resolutions_runs_and_censoring(spark):
    d = [dt.date(2024, 1, i) for i in range(1, 6)]
    dates = brk.date_index(spark.createDataFrame([(x,) for x in d], "snapshot_date date"))
    keys = spark.createDataFrame([
        (d[0], "A1", "S1"), (d[1], "A1", "S1"), (d[3], "A1", "S1"),
        (d[2], "A1", "S2"), (d[3], "A1", "S2"), (d[4], "A1", "S2"),
        (d[1], None, "S3"),
    ], "snapshot_date date, account_id string, security_id string")
    got = sorted((tuple(r) for r in brk.break_resolutions(keys, dates).collect()),
                 key=lambda r: (r[0] is None, r[0] or "", r[1], r[2]))
    assert got == [
        ("A1", "S1", d[0], d[1], d[2], 2, True),
        ("A1", "S1", d[3], d[3], d[4], 1, False),
        (None, "S3", d[1], d[1], d[2], 1, False),
    ]


def test_break_matrix_zero_fills_and_drops_all_zero_keys(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    t = dt.datetime(2024, 1, 1)
    lots = frame(spark, schemas.CUSTODIAN_LOTS, [
        (d1, d1, "A1", "S1", 5.0, 1.0, 5.0, t),
        (d1, d1, "A1", "S2", 0.0, 1.0, 0.0, t),
        (d2, d2, "A1", "S2", 0.0, 1.0, 0.0, t),
    ])
    keys = spark.createDataFrame([("A1", "S1"), ("A1", "S2")], "account_id string, security_id string")
    m = brk.break_matrix(lots, keys, "units", [d1, d2], CASH)
    assert sorted(tuple(r) for r in m.collect()) == [("A1", "S1", d1, 5.0), ("A1", "S1", d2, 0.0)]
    wide = brk.matrix_wide(m, "units", [d1, d2]).collect()
    assert len(wide) == 1 and tuple(wide[0])[2:] == (5.0, 0.0)


def test_orphan_audit(spark):
    t = dt.datetime(2024, 1, 1)
    cust = frame(spark, schemas.CUSTODIAN_TXNS, [
        (D, "G1", "A", None, "dp", D, D, 0.0, 1.0, "USD", ""),
        (D, "G2", "A", None, "dp", D, D, 0.0, 1.0, "USD", "")])
    mapped = frame(spark, schemas.MAPPED_TXNS, [
        ("G1-1", "A", "deposit", D, 1.0, t), ("G9-1", "A", "deposit", D, 1.0, t),
        ("G8-1", "x-benchmark", "deposit", D, 1.0, t), (None, None, "deposit", D, 1.0, t),
        ("g1-1", "A", "deposit", D, 1.0, t)])
    got = sorted((r.origin_id or "") for r in txn.orphan_transactions(mapped, cust).collect())
    assert got == ["", "G9-1", "g1-1"]


def test_summary_grid_dense_zeros(spark):
    cols = ("account_id string, security_id string, category string, units_reconciled boolean, "
            "price_reconciled boolean, mv_reconciled boolean")
    recon = spark.createDataFrame([
        ("A1", "S1", "Marketable", False, True, True),
        ("A1", "C1", "Cashlike", True, True, True),
        ("A2", "S2", "Marketable", True, False, True)], cols)
    grid = {(r.account_id, r.category): r for r in summ.break_grid(recon).collect()}
    assert len(grid) == 4
    assert (grid[("A2", "Cashlike")].positions, grid[("A2", "Cashlike")].any_breaks) == (0, 0)
    assert grid[("A1", "Marketable")].any_breaks == 1 and grid[("A2", "Marketable")].any_breaks == 1


def test_whatif_mv_threshold_is_unrounded(spark):
    recon = spark.createDataFrame([(100.0, 50.01), (100.0, 50.0)],
                                  "mv_book double, mv_custodian double")
    got = [r.mv_reconciled for r in summ.with_mv_threshold(recon, 50).collect()]
    assert got == [True, False]


def test_environment_recon_and_regression(spark):
    cols = "entity_id string, period_end date, " + ", ".join(
        f"{m} double" for m in schemas.NAV_METRICS)
    zeros = [0.0] * 5
    base = spark.createDataFrame([("E1", D, 0.0, 0.0, 10.0, 0.0, 0.0, 0.0, 0.0100),
                                  ("E2", D, *zeros, 0.0, 0.0)], cols)
    target = spark.createDataFrame([("E1", D, 0.0, 0.0, 11.0, 0.0, 0.0, 0.0, 0.0102)], cols)
    b, t = cmp.common_entities(base, target)
    env = cmp.abs_diff_columns(cmp.align_series(b, t))
    assert env.count() == 1
    assert cmp.any_over_threshold(env, [f"{m}_diff" for m in schemas.NAV_METRICS]).count() == 0
    reg = cmp.signed_tolerance_check(cmp.align_series(base, target, ("period_end", "entity_id")))
    rows = {r.entity_id: r for r in reg.collect()}
    assert not rows["E1"].gain_reconciled and not rows["E1"].total_return_reconciled
    assert rows["E2"].gain_target == 0.0 and rows["E2"].gain_reconciled


def _body(items, categories):
    return json.dumps({"categories": categories, "items": items})


@pytest.fixture
def transfer_case(spark):
    def day(n):
        return dt.date(2024, 1, n)
    fx = frame(spark, schemas.FX_RATES, [
        (day(5), "USD", "CAD", 1.25), (day(8), "USD", "CAD", 1.30),
        (day(5), "USD", "EUR", 0.80),
        (day(5), "CAD", "USD", 0.80), (day(8), "CAD", "USD", 0.80)])
    prices = frame(spark, schemas.MARKET_PRICES, [
        ("X", day(5), 10.0, "primary"), ("X", day(5), 12.0, "secondary"),
        ("Y", day(8), 5.0, "primary")])
    master = frame(spark, schemas.SECURITIES, [
        ("X", "Sec X", "X", "cs", "CAD", 1.0), ("Y", "Sec Y", "Y", "cs", "USD", 1.0)])
    rows = [
        (1, "A", day(5), None, "f", "deposit", "CAD", 130.0, None, 1.30, None, ""),
        (2, "A", day(6), None, "f", "withdrawal", "EUR", 100.0, None, None, None, ""),
        (3, "A", day(5), None, "f", "deposit", "GBP", 100.0, None, None, None, ""),
        (4, "A", day(9), None, "f", "deposit", "USD", 100.0, None, None, None, ""),
        (5, "A", day(5), "X", "f", "transfer-security-in", "CAD", None, 1.0, None, 250.0, ""),
        (6, "A", day(8), "X", "f", "transfer-security-out", "CAD", None, 13.0, None, None, ""),
        (7, "A", day(6), "X", "f", "transfer-security-in", "CAD", None, 13.0, None, None, ""),
        (8, "A", day(5), "X", "t", "deposit", "CAD", 1.0, None, None, None, ""),
        (9, "A", day(5), "X", "f", "buy", "CAD", 1.0, None, None, None, ""),
        (10, "A", day(5), "X", "f", "transfer-security-in", "CAD", None, 0.0, None, None, ""),
    ]
    txns = frame(spark, schemas.BOOK_TRANSFERS, rows)
    return txns, master, prices, fx


def test_current_transactions_merge_is_idempotent(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = [(d1, "G1", "A", "S", "by", d1, d1, 1.0, 10.0, "USD", ""),
            (d2, "G1", "A", "S", "by", d1, d1, 1.0, 11.0, "USD", ""),
            (d1, "G2", "A", "S", "sl", d1, d1, 2.0, 5.0, "USD", "")]
    all_txns = frame(spark, schemas.CUSTODIAN_TXNS, rows)
    f1 = all_txns.filter(F.col("snapshot_date") == d1)
    f2 = all_txns.filter(F.col("snapshot_date") == d2)
    state = txn.current_transactions(f1)
    merged = txn.merge_folder(txn.merge_folder(state, f2), f1)
    want = sorted(tuple(r) for r in txn.current_transactions(all_txns).collect())
    assert sorted(tuple(r) for r in merged.collect()) == want
    g1 = [r for r in want if r[0] == "G1"][0]
    assert g1[1:3] == (d1, d2) and g1[9] == 11.0
