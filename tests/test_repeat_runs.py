"""Jobs meet new data at an old path, folders of part files, and odd values."""

import json
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from ledgermatch.plans import breaks, pack, recon, streams, summary
from ledgermatch.sources.schemas import API_RESPONSES, CUSTODIAN_LOTS, FEEDS
from ledgermatch.sources.sinks import write_per_entity
from ledgermatch.sources.tables import read_feed


def _calc(response_id, entity, body, minute=0, request="{}"):
    return (response_id, "calc", "account", entity, "000000001", None, 200,
            f"2026-02-01 09:{minute:02d}:00", request, json.dumps(body))


def _responses(spark, rows):
    names = [f.name for f in API_RESPONSES.fields]
    df = spark.createDataFrame(rows, ", ".join(f"{n} {'long' if n in ('response_id', 'page_offset') else 'int' if n == 'http_status' else 'string'}" for n in names))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in API_RESPONSES.fields])


def test_heavy_hitters_leave_nothing_cached(spark, data_dir):
    assert summary.heavy_hitter_break_securities(spark, os.path.join(data_dir, "sf0.001")).count()
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_streams_read_folders_of_parts(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    for name in FEEDS:
        read_feed(spark, root, name).repartition(2).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    for job in (streams.streaming_lot_ingest, streams.streaming_position_totals, streams.streaming_break_monitor,
                streams.streaming_mapped_audit, streams.streaming_calc_responses):
        rows = spark_rows(job(spark, scratch))
        assert rows and rows == spark_rows(job(spark, root)), job.__name__


def test_newer_response_without_rows_replaces_older(spark, scratch):
    item = {"data": [{"category_id": "name", "value": "A"}]}
    categories = [{"id": "name", "name": "Name", "value_type": "string"}]
    listing = (1, "entities", "account", None, None, 0, 200, "2026-02-01 08:00:00", "{}",
               json.dumps({"results": [{"firm_provided_key": "000000001", "entity_id": "e1"}]}))
    first = _responses(spark, [listing, _calc(2, "e1", {"categories": categories, "items": [item]})])
    second = _responses(spark, [_calc(3, "e1", {"categories": categories, "items": []}, 5)])
    from ledgermatch.streaming import reports as stream
    source, landed, rows, checkpoint = (os.path.join(scratch, n) for n in ("in", "landed", "rows", "checkpoint"))
    counts = []
    for batch in (first, second):
        batch.write.mode("append").parquet(source)
        stream.stream_calc_responses(spark, source, landed, rows, checkpoint)
        counts.append(stream.current_rows(spark, landed, rows).count())
    assert counts == [1, 0]


def test_entities_keep_leading_zeros(spark, scratch):
    df = spark.createDataFrame([("000000001", "2026-01-31", 1.0)], "entity_id string, period_end string, gain double")
    assert write_per_entity(df, scratch).first()["entity_id"] == "000000001"


def in_order(rows, columns):
    """Whether rows are sorted by the columns, nulls last."""
    keys = [[(r[c] is None, r[c] if r[c] is not None else 0) for c in columns] for r in rows]
    return keys == sorted(keys)


def test_report_pack(spark, data_dir, scratch, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    dates, daily_recon = [], pack.pos.daily_recon
    monkeypatch.setattr(pack.pos, "daily_recon", lambda *a: dates.append(a[3]) or daily_recon(*a))
    listed = {r["report"]: r["row_count"] for r in pack.daily_report_pack(spark, root, out=scratch).collect()}
    assert len(listed) in (11, 12) and len(dates) == len(set(dates)) == 2
    (date,) = os.listdir(os.path.join(scratch, "daily_position_recon"))
    for name, job in {**vars(breaks), **vars(summary), **vars(recon)}.items():
        if name in listed and not name.endswith("matrix"):
            want = job(spark, root)
            got = spark.read.schema(want.schema).csv(f"{scratch}/{name}/{date}", header=True, multiLine=True, escape='"')
            assert spark_rows(got) == spark_rows(want), name
            if name in ("daily_recon_breaks", "daily_new_breaks", "daily_fixed_breaks"):
                assert in_order(got.collect(), ("account_id", "category", "units_diff", "security_name", "security_id"))
    keys = breaks.break_units_matrix(spark, root).select("account_id", "security_id").distinct()
    assert listed["break_units_matrix"] == keys.count()
    again = pack.daily_report_pack(spark, root, out=scratch)
    assert {r["report"]: r["row_count"] for r in again.collect()} == listed
    assert os.listdir(os.path.join(scratch, "daily_position_recon")) == [date]


@pytest.mark.parametrize("job", [
    streams.streaming_lot_ingest, streams.streaming_position_totals, streams.streaming_break_monitor,
    streams.streaming_mapped_audit, streams.streaming_calc_responses], ids=lambda job: job.__name__)
def test_streams_resume_in_their_work_folder(spark, data_dir, scratch, job):
    def written():
        return {p: p.stat().st_mtime_ns for p in Path(scratch).rglob("*.parquet")}

    first = sorted(map(str, job(spark, f"{data_dir}/sf0.001", work=scratch).collect()))
    files = written()
    assert first and files
    assert sorted(map(str, job(spark, f"{data_dir}/sf0.001", work=scratch).collect())) == first
    assert written() == files
