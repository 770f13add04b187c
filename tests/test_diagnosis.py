"""Break causes, late corrections, account returns and mapped values by hand.

All rows are made up for the tests.
"""

import datetime as dt

from helpers import spark_rows
from ledgermatch.operators import controls
from ledgermatch.operators import transactions as txn
from ledgermatch.plans import breaks
from ledgermatch.sources import schemas

D1, D2, D3, D4 = (dt.date(2026, 3, d) for d in (2, 3, 4, 5))


def rows(spark, schema, values):
    return spark.createDataFrame([tuple(v.get(f.name) for f in schema.fields) for v in values], schema)


def at(day, hour):
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=dt.timezone.utc)


def lot(day, account, security, units, price=1.0, **more):
    return {"snapshot_date": day, "position_date": day, "account_code": account, "security_id": security, "current": units,
            "price": price, "mv_local": units * price, "loaded_at": at(day, 6), **more}


def position(day, account, security, units, price=1.0, **more):
    return {"position_date": day, "account": account, "instrument": security, "scale": 1.0, "units": units,
            "price": price, "mv": units * price, "is_dead": "f", **more}


def write(spark, root, **feeds):
    for name, values in feeds.items():
        rows(spark, schemas.FEEDS[name], values).write.parquet(f"{root}/{name}.parquet")
    return root


def test_each_cause_is_found(spark, scratch):
    book = [position(D1, "A", "DEAD", 100.0, is_dead="t"), position(D1, "A_1", "SLEEVE", 100.0),
            position(D1, "A", "DATE", 100.0), position(D1, "A", "REPEAT", 100.0), position(D1, "A", "PRICE", 100.0),
            position(D1, "A", "REAL", 100.0), position(D1, "A_2", "BOTH", 100.0, is_dead="t"),
            position(D1, "A", "FINE", 100.0), position(D1, "A", "USD", 100.0)]
    lots = [lot(D1, "A", s, 100.0) for s in ("DEAD", "SLEEVE", "REPEAT", "REPEAT", "BOTH", "FINE")]
    lots += [lot(D1, "A", "DATE", 100.0, position_date=D2), lot(D1, "A", "PRICE", 60.0), {**lot(D1, "A", "PRICE", 40.0), "price": None},
             lot(D1, "A", "REAL", 50.0), lot(D1, "A", breaks.pos.CUSTODIAN_CASH_ID, 50.0), lot(D1, "A", breaks.pos.CUSTODIAN_CASH_ID, 50.0)]
    root = write(spark, scratch, book_positions=book, custodian_lots=lots, securities=[])
    got = {r["security_id"]: r["causes"] for r in breaks.break_causes(spark, root).collect()}
    assert got == {"DEAD": ["dead"], "SLEEVE": ["sleeve"], "DATE": ["date"], "REPEAT": ["repeats"],
                   "PRICE": ["prices"], "REAL": [], "BOTH": []}


def test_no_late_lots_no_corrections(spark, scratch):
    root = write(spark, f"{scratch}/lake", book_positions=[position(D1, "A", "S", 1.0)],
                 custodian_lots=[lot(D1, "A", "S", 9.0)], securities=[])
    assert breaks.late_break_corrections(spark, root, f"{scratch}/out").count() == 0
    assert breaks.break_reports(spark, f"{scratch}/out").count() == 1


def test_returns_leave_out_flows(spark):
    lots = rows(spark, schemas.CUSTODIAN_LOTS, [
        lot(D1, "A", "S", 100.0), lot(D2, "A", "S", 160.0), lot(D3, "A", "S", 176.0), lot(D3, "B", "S", 40.0),
        lot(D1, "C", "S", 0.5), lot(D2, "C", "S", 5.0)])
    schema = schemas.FEEDS["custodian_txns"]
    flow = {"snapshot_date": D3, "account_code": "A", "currency": "USD"}
    txns = rows(spark, schema, [
        {**flow, "transaction_guid": "1", "transaction_code": "dp", "trade_date": D2, "amount": -50.0},
        {**flow, "transaction_guid": "2", "transaction_code": "dv", "trade_date": D2, "amount": 9.0},
        {**flow, "transaction_guid": "3", "transaction_code": "wd", "trade_date": D3, "amount": 7.0, "currency": "XXX"},
        {**flow, "transaction_guid": "4", "transaction_code": "dp", "trade_date": D1, "amount": 7.0}])
    master = rows(spark, schemas.FEEDS["securities"], [{"security_id": "S", "currency": "USD"}])
    rates = rows(spark, schemas.FEEDS["fx_rates"], [
        {"base_name": "USD", "foreign_name": "CAD", "rate_date": D1, "close": 1.25}])
    got = spark_rows(controls.account_performance(lots, txns, master, rates))
    assert got == [("2026-03-03", "A", 100.0, 50.0, 160.0, 10.0, 0.066667, 0.066667, 0),
                   ("2026-03-03", "C", 0.5, 0.0, 5.0, 4.5, None, None, 0),
                   ("2026-03-04", "A", 160.0, 0.0, 176.0, 16.0, 0.1, 0.173333, 1),
                   ("2026-03-04", "B", 0.0, 0.0, 40.0, 40.0, None, None, 0),
                   ("2026-03-04", "C", 5.0, 0.0, 0.0, -5.0, -1.0, -1.0, 0)]


def test_legs_carry_their_transaction_together(spark):
    sent = {"snapshot_date": D1, "transaction_code": "by", "account_code": "A", "trade_date": D1}
    current = txn.current_transactions(rows(spark, schemas.FEEDS["custodian_txns"], [
        {**sent, "transaction_guid": g, "amount": a} for g, a in (("split", 0.3), ("moved", 5.0), ("alone", 1.0))]
        + [{**sent, "snapshot_date": D2, "transaction_guid": "moved", "amount": 6.0}]))
    leg = {"custodian_account_id": "A", "trade_date": D1, "transaction_type": "buy", "mapped_at": at(D1, 8)}
    mapped = rows(spark, schemas.FEEDS["mapped_txns"], [
        {**leg, "origin_id": "split-1", "amount": 0.1}, {**leg, "origin_id": "split-2", "amount": 0.2},
        {**leg, "origin_id": "split-2", "amount": 0.2}, {**leg, "origin_id": "moved-1", "amount": 6.0, "trade_date": D2},
        {**leg, "origin_id": "moved-2", "amount": 0.0, "custodian_account_id": None}, {**leg, "origin_id": "SPLIT-1", "amount": 9.0}])
    assert spark_rows(txn.mapped_values(current, mapped)) == [
        ("moved", "A", "2026-03-02", 2, 6.0, 6.0, 0.0, False, False, False),
        ("split", "A", "2026-03-02", 2, 0.3, 0.3, 0.0, True, True, True)]
