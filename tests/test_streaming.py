"""Streaming KPIs equal the batch queries whatever the batch boundaries,
with every record delivered twice and a restart from the checkpoint halfway."""

import dataclasses
import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from canteenwatch import jobs
from canteenwatch.sources.tables import Tables
from canteenwatch.streaming import kpi_stream
from canteenwatch.streaming.store import FactStore

CHUNKS = 4


def split_topic(src: str, dest_dir: str, first: int, last: int) -> None:
    """Write chunks ``first..last-1`` of a topic as files, each twice.

    Like a broker consumer, chunk ``i`` holds the ``i``-th quarter of every
    partition's records in offset order.
    """
    table = pq.read_table(src)
    os.makedirs(dest_dir, exist_ok=True)
    frame = table.to_pandas().sort_values(["partition", "offset"], kind="stable")
    rank = frame.groupby("partition").cumcount()
    size = frame.groupby("partition")["offset"].transform("size")
    frame["chunk"] = (rank * CHUNKS // size).astype(int)
    for i in range(first, last):
        part = pa.Table.from_pandas(frame[frame["chunk"] == i].drop(columns="chunk"), schema=table.schema,
                                    preserve_index=False)
        pq.write_table(part, f"{dest_dir}/chunk{i}.parquet")
        pq.write_table(part, f"{dest_dir}/chunk{i}-copy.parquet")


def run_in_two_phases(spark, base, scratch, topics, run):
    sources = {t: f"{scratch}/in/{t}" for t in topics}
    for t in topics:
        split_topic(f"{base}/{t}.parquet", sources[t], 0, CHUNKS // 2)
    run(sources)
    for t in topics:
        split_topic(f"{base}/{t}.parquet", sources[t], CHUNKS // 2, CHUNKS)
    return run(sources)


def same_rows(a, b):
    ra = sorted(tuple(r) for r in a.collect())
    rb = sorted(tuple(r) for r in b.collect())
    assert ra == rb
    assert len(ra) > 0


@pytest.fixture()
def base(data_root):
    return f"{data_root}/sf0.001"


def test_check_stream_equals_batch(spark, base, scratch):
    dims = jobs.Dimensions(Tables(spark, base))
    work = f"{scratch}/work"

    def run(sources):
        return kpi_stream.run_kpi_stream(spark, kpi_stream.CHECKS, sources, dims, work, 48.0, max_files_per_trigger=1)

    publisher = run_in_two_phases(spark, base, scratch, kpi_stream.CHECKS.topics, run)
    same_rows(publisher.final_school_rows().select(*jobs.CHECK_ROW_COLUMNS), jobs.check_by_school(spark, base))


def test_sample_stream_equals_batch(spark, base, scratch):
    dims = jobs.Dimensions(Tables(spark, base))
    work = f"{scratch}/work"

    def run(sources):
        return kpi_stream.run_kpi_stream(spark, kpi_stream.SAMPLES, sources, dims, work, 48.0, max_files_per_trigger=1)

    publisher = run_in_two_phases(spark, base, scratch, kpi_stream.SAMPLES.topics, run)
    same_rows(publisher.final_school_rows().select(*jobs.SAMPLE_ROW_COLUMNS), jobs.sample_by_school(spark, base))


def test_delivery_stream_equals_batch_with_lines_first(spark, base, scratch):
    dims = jobs.Dimensions(Tables(spark, base))
    work = f"{scratch}/work"
    lines_first = dataclasses.replace(kpi_stream.DELIVERIES, topics=["delivery_line_cdc", "delivery_cdc"])

    def run(sources):
        return kpi_stream.run_kpi_stream(spark, lines_first, sources, dims, work, 48.0, max_files_per_trigger=1)

    publisher = run_in_two_phases(spark, base, scratch, lines_first.topics, run)
    same_rows(publisher.final_school_rows().select(*jobs.DELIVERY_ROW_COLUMNS), jobs.delivery_by_school(spark, base))


def test_check_that_moves_to_another_day_counts_once(spark, scratch):
    # Made-up records: check "a" is inserted again on the next day, in a later batch, and "b" stays
    def record(offset, check_id, day):
        signed = int(dt.datetime(2025, 4, day, 9, tzinfo=dt.timezone.utc).timestamp() * 1000)
        after = {"id": check_id, "catering_id": "C1", "safeter_id": f"P{check_id}", "sign_type": "1", "sign_time": str(signed)}
        return "k", json.dumps({"before": None, "after": after, "op": "c"}), 0, offset, dt.datetime(2025, 4, day, 12)

    store = FactStore(spark, f"{scratch}/work")
    versions = kpi_stream.CHECKS.versions["normal_check_cdc"]
    batches = [[record(0, "a", 10), record(1, "b", 10)], [record(2, "a", 11)], [record(3, "c", 10)]]
    touched = []
    for number, rows in enumerate(batches):
        facts = versions(spark.createDataFrame(rows, kpi_stream.RECORD_SCHEMA))
        days = store.append("normal_check_cdc", number, facts, 48.0)
        touched.append(sorted({*days, *store.note_moves("normal_check_cdc", number, days)}))
    first, second = dt.date(2025, 4, 10), dt.date(2025, 4, 11)
    assert touched == [[first], [first, second], [first]]
    counted = [sorted(r.id for r in kpi_stream.stored_checks(store, [day]).collect()) for day in (first, second)]
    assert counted == [["b", "c"], ["a"]]


def test_ids_are_not_looked_up_beyond_the_days_in_which_checks_move(spark, scratch):
    store = FactStore(spark, f"{scratch}/work", move_days=10)
    touched = []
    for number, (check_id, day) in enumerate([("a", 1), ("b", 12), ("b", 14), ("a", 28)]):
        signed = dt.datetime(2025, 4, day, 4, tzinfo=dt.timezone.utc)
        facts = spark.createDataFrame([(check_id, signed, dt.date(2025, 4, day))], "id string, event_ts timestamp, biz_date date")
        days = store.append("normal_check_cdc", number, facts, 48.0)
        touched.append(sorted(d.day for d in store.note_moves("normal_check_cdc", number, days)))
    assert touched == [[], [], [12, 14], []]
