"""Published results are withdrawn when a day no longer has them."""

import datetime as dt
import json
from types import SimpleNamespace

from canteenwatch.streaming import kpi_stream

DAY = dt.date(2025, 4, 10)


def passed_check(offset, person, day=10):
    """A made-up record: ``person`` passes the check at the only canteen."""
    signed = int(dt.datetime(2025, 4, day, 9, tzinfo=dt.timezone.utc).timestamp() * 1000)
    after = {"id": f"check-{person}-{day}", "catering_id": "C1", "safeter_id": person, "sign_type": "1", "sign_time": str(signed)}
    return "k", json.dumps({"op": "c", "before": None, "after": after}), 0, offset, dt.datetime(2025, 4, day, 12)


def one_school(spark):
    """One canteen of one school, where a single person must take the check."""
    return SimpleNamespace(
        canteen_org=lambda: spark.createDataFrame([("C1", "S1", "North")], "restaurant_id string, organ_no string, organ_name string"),
        headcount=lambda: spark.createDataFrame([("C1", 1)], "catering_id string, staff_num long"),
        school_headcount=lambda: spark.createDataFrame([("S1", 1)], "organ_no string, staff_num long"))


def test_day_that_loses_its_school(spark, scratch):
    for emit_unchanged in (False, True):
        publisher = kpi_stream.KpiPublisher(spark, kpi_stream.CHECKS, one_school(spark), f"{scratch}/{emit_unchanged}",
                                            48.0, emit_unchanged, messages=True)

        def read(batch_id, *records):
            publisher.process("normal_check_cdc", spark.createDataFrame(records, kpi_stream.RECORD_SCHEMA), batch_id)
            return {(m.kind, m.biz_date, m.school_id): json.loads(m.payload)
                    for m in publisher.standing_messages().collect()}

        school = {"schId": "North", "id": "S1", "staffNum": 1, "checkNum": 1, "noPassNum": 0, "execRate": 100.0,
                  "passRate": 100.0}
        summary = {name: school[name] for name in ("staffNum", "checkNum", "execRate", "passRate")}
        expected = {("summary", DAY, ""): summary, ("school", DAY, "S1"): school, ("board", DAY, ""): [school]}
        assert read(0, passed_check(0, "P1")) == expected
        assert read(0, passed_check(0, "P1")) == expected  # a repeated batch
        # Twice as many people as must be checked: the figures are implausible and withheld.
        assert read(1, passed_check(1, "P2")) == {}
        assert publisher.final_school_rows().collect() == []
        boards = {row.batch: (row.schools, row.board) for row in publisher.board_versions().collect()}
        assert boards[1] == (0, "[]")
        assert set(read(2, passed_check(2, "P1", day=11))) == {(kind, dt.date(2025, 4, 11), school) for kind, school in
                                                               (("summary", ""), ("school", "S1"), ("board", ""))}
