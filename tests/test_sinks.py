"""Reruns of the table writers over small made-up rows."""

import datetime as dt
from pathlib import Path

from canteenwatch import jobs
from canteenwatch.sinks import tables
from canteenwatch.sinks.tables import KeyedTable, overwrite_days, replace_days


def test_replayed_batch_does_not_bring_back_deleted_keys(spark, scratch):
    columns = "id string, offset long, status string, _upsert boolean"
    first = spark.createDataFrame([("a", 1, "new", True), ("b", 2, "new", True)], columns)
    second = spark.createDataFrame([("a", 3, None, False), ("b", 4, "done", True)], columns)
    table = KeyedTable(spark, f"{scratch}/state", "id", "offset")
    for batch in (first, second, first, second):
        table.merge(batch)
    assert [tuple(row) for row in table.current().collect()] == [("b", 4, "done")]
    again = spark.createDataFrame([("a", 5, "back", True)], columns)
    assert sorted(tuple(row) for row in table.merge(again).collect()) == [("a", 5, "back"), ("b", 4, "done")]


def test_output_without_rows_reads_back_empty(spark, scratch):
    rows = spark.createDataFrame([], "biz_date date, n long")
    stored = overwrite_days(rows, f"{scratch}/days")
    assert stored.columns == ["biz_date", "n"] and stored.count() == 0


def test_backfill_of_an_unknown_district_is_complete(spark, data_root, scratch):
    counts = jobs.kpi_backfill(spark, f"{data_root}/sf0.001", district="no such district", out_dir=scratch)
    assert counts.where("domain = 'check'").agg({"schools": "sum"}).first()[0] in (None, 0)


def test_a_recomputed_day_without_rows_becomes_empty(spark, scratch):
    def rows(*found):
        return spark.createDataFrame([(dt.date(2025, 4, day), value) for day, value in found], "biz_date date, value string")

    def content(table):
        return sorted((row.biz_date.day, row.value) for row in table.collect())

    path = f"{scratch}/days"
    replace_days(rows((1, "a"), (2, "b"), (3, "c"), (4, "d")), path)
    table, span = replace_days(rows((2, "B"), (4, "D")), path)
    assert content(table) == [(1, "a"), (2, "B"), (4, "D")] and span == (dt.date(2025, 4, 2), dt.date(2025, 4, 4))
    table, _ = replace_days(rows((2, "x")), path, span)
    assert content(table) == [(1, "a"), (2, "x")]
    assert content(replace_days(rows(), path, span)[0]) == [(1, "a")]
    assert content(replace_days(rows(), path)[0]) == [(1, "a")]
    assert replace_days(rows(), f"{scratch}/none")[1] is None


def test_replayed_steps_take_equally_many_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_FILE", 100)
    start = dt.datetime(2025, 4, 1)
    rows = [(i, start + dt.timedelta(minutes=i)) for i in range(1000)]
    records = spark.createDataFrame(rows, "offset bigint, timestamp timestamp").repartition(7)
    count = tables.write_slices(records, f"{scratch}/topic", 2)
    files = sorted(Path(f"{scratch}/topic").glob("*.parquet"), key=lambda file: file.stat().st_mtime_ns)
    assert count > 1 and len(files) == 2 * count
    steps = [{row.offset for row in spark.read.parquet(*map(str, part)).collect()} for part in (files[:count], files[count:])]
    assert max(steps[0]) < min(steps[1]) and len(steps[0] | steps[1]) == 1000


def test_tasks_can_share_a_replayed_step(spark, scratch):
    records = spark.range(100_000).selectExpr("id as offset", "timestamp_seconds(1743465600 + id) as timestamp")
    assert tables.write_slices(records, f"{scratch}/topic", 2) == 2
    assert len(list(Path(f"{scratch}/topic").glob("*.parquet"))) == 4
