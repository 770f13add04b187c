"""Landing raw custodian CSV files: headers, exact text and reruns."""

import datetime as dt
import os

import pytest

from ledgermatch.sources.ingest import CUSTODIAN_FILES, land_csv_drop, read_csv_drop

TXN_HEADERS = list(CUSTODIAN_FILES["custodian_txns"][1])


def _write(drop, day, file, headers, rows):
    os.makedirs(os.path.join(drop, day), exist_ok=True)
    with open(os.path.join(drop, day, file), "w", newline="") as out:
        for row in [dict(zip(headers, headers)), *rows]:
            out.write(",".join(f'"{row.get(h, "")}"' if row.get(h) else "" for h in headers) + "\n")


def _txn(guid, amount="1.5", **more):
    return {"TransactionGUID": guid, "AccountCode": "000000007", "Amount": amount, "TradeDate": "2026-02-02"} | more


def test_fields_go_by_header_and_text_stays_exact(spark, scratch):
    # Made up: text that careless CSV readers alter.
    odd = ' NA, ""quoted"" \\ back\nnext line é '
    _write(scratch, "20260202", "Transaction.csv", TXN_HEADERS, [_txn("G1", Description=odd)])
    _write(scratch, "20260203", "Transaction.csv", ["Extra", *TXN_HEADERS[::-1]],
           [_txn("G2", Quantity="NaN", Extra="x"), _txn("G3", Description="NA")])
    rows = {r["transaction_guid"]: r for r in read_csv_drop(spark, scratch, "custodian_txns").collect()}
    assert rows["G1"]["description"] == odd.replace('""', '"')
    assert rows["G1"]["account_code"] == "000000007" and rows["G1"]["currency"] is None
    assert rows["G2"]["quantity"] is None and rows["G2"]["amount"] == 1.5
    assert rows["G3"]["description"] == "NA" and rows["G3"]["snapshot_date"] == dt.date(2026, 2, 3)


def test_missing_column_fails(spark, scratch):
    _write(scratch, "20260202", "Transaction.csv", [h for h in TXN_HEADERS if h != "Amount"], [_txn("G1")])
    with pytest.raises(ValueError, match="Amount"):
        read_csv_drop(spark, scratch, "custodian_txns")


def test_rerun_replaces_only_its_date(spark, scratch):
    drop, lake = os.path.join(scratch, "drop"), os.path.join(scratch, "lake")
    lots = list(CUSTODIAN_FILES["custodian_lots"][1])
    for day in ("20260202", "20260203"):
        _write(drop, day, "Transaction.csv", TXN_HEADERS, [_txn(f"G{day}")])
        _write(drop, day, "Position.csv", lots, [{"AccountCode": "1", "SecurityID": day}])
    land_csv_drop(spark, drop, lake)
    for day in ("20260202", "20260203"):
        _write(drop, day, "Transaction.csv", TXN_HEADERS, [_txn(f"new{day}")])
    land_csv_drop(spark, drop, lake, folder="20260203")
    found = spark.read.parquet(f"{lake}/custodian_txns").select("transaction_guid").collect()
    assert {r[0] for r in found} == {"G20260202", "new20260203"}
    assert spark.read.parquet(f"{lake}/custodian_lots").count() == 2
