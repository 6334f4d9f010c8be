"""Early results end up equal to the batch queries, and each batch adds to the counts of those before."""

import datetime as dt
import json

import pytest

from canteenwatch import jobs
from canteenwatch.plans.dashboards import SUMMARY_FIELDS
from canteenwatch.sources.tables import Tables
from canteenwatch.streaming import early
from canteenwatch.streaming.kpi_stream import RECORD_SCHEMA


def last_payloads(rows):
    last = {}
    for row in sorted(rows, key=lambda r: r.batch):
        last[row.domain, row.biz_date, row.school_id] = row.payload
    return {key: json.loads(payload) for key, payload in last.items() if payload}


def test_last_early_results_equal_the_batch_queries(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    rows = jobs.early_partial_results(spark, base, work_dir=scratch, interval="0 seconds").collect()
    assert len({(r.domain, r.batch) for r in rows}) >= 6  # each domain has partial results first
    got = last_payloads(rows)
    for domain, summary, schools, key in (
            ("check", jobs.check_summary, jobs.check_by_school, "id"),
            ("sample", jobs.sample_summary, jobs.sample_by_school, "schId"),
            ("delivery", jobs.delivery_summary, jobs.delivery_by_school, "schId")):
        want = {(domain, r.biz_date, ""): {f: r[f] for f in SUMMARY_FIELDS[domain]} for r in summary(spark, base).collect()}
        assert want and {k: v for k, v in got.items() if k[0] == domain and not k[2]} == want
        fields = next(d.school_fields for d in early.DOMAINS if d.name == domain)
        want = {(domain, r.biz_date, r[key]): {f: r[f] for f in fields} for r in schools(spark, base).collect()}
        assert want and {k: v for k, v in got.items() if k[0] == domain and k[2]} == want


@pytest.fixture()
def check_record(spark):
    """Write one made-up check record to a topic's folder."""
    def write(folder, offset, person, canteen, day=10):
        signed = int(dt.datetime(2025, 4, day, 9, tzinfo=dt.timezone.utc).timestamp() * 1000)
        after = {"id": f"check{offset}", "catering_id": canteen, "safeter_id": person, "sign_type": "1", "sign_time": str(signed)}
        row = ("k", json.dumps({"before": None, "after": after, "op": "c"}), 0, offset, dt.datetime(2025, 4, day, 12))
        spark.createDataFrame([row], RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return write


def test_people_count_once_across_batches_and_restarts(spark, data_root, scratch, check_record):
    dims = jobs.Dimensions(Tables(spark, f"{data_root}/sf0.001"))
    canteen = dims.canteen_org().where("organ_no is not null").first().restaurant_id
    sources = {topic: f"{scratch}/{topic}" for topic in early.CHECKS.topics}
    for topic in sources.values():
        check_record(topic, 0, "P0", canteen)

    def start():
        return early.start_early_results(spark, early.CHECKS, sources, dims, f"{scratch}/work", "0 seconds", state_partitions=4)

    def counted(results):
        return [(r.batch, r.checked, r.passed) for r in results._read([results.path]).where(
            "school_id = ''").orderBy("batch").collect()]

    results, query = start()
    try:
        query.processAllAvailable()
        assert [c[1:] for c in counted(results)] == [(1, 1)]
        for offset, person in ((1, "P1"), (2, "P0"), (3, "P2")):
            check_record(sources["normal_check_cdc"], offset, person, canteen)
            query.processAllAvailable()
    finally:
        query.stop()
    # No batch without records, which would read all marks of the open days only to drop those of closed ones
    assert all(progress.numInputRows for progress in query.recentProgress if "addBatch" in progress.durationMs)
    # Person P0 came again and changed nothing
    assert [c[1:] for c in counted(results)] == [(1, 1), (2, 2), (3, 3)]
    results, query = start()
    try:
        check_record(sources["normal_check_cdc"], 4, "P1", canteen)
        check_record(sources["normal_check_cdc"], 5, "P4", canteen)
        query.processAllAvailable()
    finally:
        query.stop()
    assert counted(results)[-1][1:] == (4, 4)
