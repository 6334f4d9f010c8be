"""The streamed scorecard counts each day under the snapshot of the day before."""

import datetime as dt
import json

from pyspark.sql import functions as F

from canteenwatch import jobs
from canteenwatch.plans import dimensions
from canteenwatch.sources.tables import Tables
from canteenwatch.streaming import kpi_stream, scorecard


def test_days_equal_the_batch_scorecard_at_their_own_snapshot(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    found = jobs.scorecard_stream_live_dimensions(spark, base, work_dir=scratch).collect()
    district = dimensions.largest_district(Tables(spark, base).snapshot("canteen_snapshot", "20250428")).first()["district"]
    days = sorted({row.biz_date for row in found})
    for day in (days[0], days[len(days) // 2], days[-1]):
        snapshot = (day - dt.timedelta(days=1)).strftime("%Y%m%d")
        expected = jobs.school_daily_scorecard(spark, base, snapshot, district).where(F.col("biz_date") == F.lit(day))
        rows = [tuple(row) for row in found if row.biz_date == day]
        assert len(rows) == len(set(rows)) and set(rows) == {tuple(row) for row in expected.collect()}


def passed_check(offset, person, day):
    """A made-up record: ``person`` passes the check at canteen C1."""
    signed = int(dt.datetime(2025, 4, day, 9, tzinfo=dt.timezone.utc).timestamp() * 1000)
    after = {"id": f"check-{person}-{day}", "catering_id": "C1", "safeter_id": person, "sign_type": "1", "sign_time": str(signed)}
    return "k", json.dumps({"op": "c", "before": None, "after": after}), 0, offset, dt.datetime(2025, 4, day, 12)


def add_snapshot(spark, base, day, school):
    """A made-up snapshot: canteen C1 with two cooks belongs to ``school``."""
    for name, rows, schema in (
            ("canteen_snapshot", [("C1", "D", "1", "0", day)], "id string, superior_id string, status string, del_flag string, dt string"),
            ("staff_snapshot", [(person, "C1", "1", "1", "0", day) for person in ("P1", "P2")],
             "id string, catering_id string, job string, status string, del_flag string, dt string"),
            ("restaurant_info_snapshot", [("C1", school, f"{school} of {day}", day)],
             "restaurant_id string, organ_no string, organ_name string, dt string")):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{base}/{name}.parquet")


def test_facts_wait_for_their_snapshot(spark, scratch):
    base = f"{scratch}/tables"
    add_snapshot(spark, base, "20250409", "S1")

    def read(publisher, batch_id, *records):
        publisher.process("normal_check_cdc", spark.createDataFrame(records, kpi_stream.RECORD_SCHEMA), batch_id)
        return standing(publisher)

    def standing(publisher):
        return {(row.biz_date.day, row.school_id, row.school_name, row.checkNum, row.execRate)
                for row in publisher.scorecard().collect()}

    publisher = scorecard.ScorecardPublisher(Tables(spark, base), f"{scratch}/work")
    tenth = (10, "S1", "S1 of 20250409", 1, 50.0)
    records = passed_check(0, "P1", 10), passed_check(1, "P1", 11)
    assert read(publisher, 0, *records) == {tenth}
    assert read(publisher, 0, *records) == {tenth}  # a repeated batch
    add_snapshot(spark, base, "20250410", "S2")  # the canteen moves to another school
    publisher.refresh()
    eleventh = (11, "S2", "S2 of 20250410", 1, 50.0)
    assert standing(publisher) == {tenth, eleventh}
    # After a restart, a late check of the tenth still counts under the snapshot of the ninth.
    publisher = scorecard.ScorecardPublisher(Tables(spark, base), f"{scratch}/work")
    assert read(publisher, 1, passed_check(2, "P2", 10)) == {(10, "S1", "S1 of 20250409", 2, 100.0), eleventh}
    assert publisher.versions().count() == 3  # only changed rows were published


def test_snapshots_are_not_broadcast_by_the_size_of_their_files(spark, scratch, monkeypatch, capsys):
    base = f"{scratch}/tables"
    add_snapshot(spark, base, "20250409", "S1")
    build, plans = scorecard.scorecard_rows, []

    def explained(*args):
        rows = build(*args)
        rows.explain()
        plans.append(capsys.readouterr().out)
        return rows

    monkeypatch.setattr(scorecard, "scorecard_rows", explained)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    publisher = scorecard.ScorecardPublisher(Tables(spark, base), f"{scratch}/work")
    publisher.process("normal_check_cdc", spark.createDataFrame([passed_check(0, "P1", 10)], kpi_stream.RECORD_SCHEMA), 0)
    assert len(plans) == 1 and "SortMergeJoin" in plans[0] and "BroadcastHashJoin" not in plans[0]
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == before
