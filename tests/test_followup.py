"""Follow-up, coverage, supplier and history plans on a few rows worked out by hand.

All people, records and names are made up for the test.
"""

import datetime as dt
import json

import pytest

from canteenwatch.plans import deliveries, dimensions, followup, history, samples

DAY = dt.date(2025, 4, 10)
CHECKS = "flag string, id string, catering_id string, safeter_id string, event_ts timestamp, biz_date date"


def at(hour, minute=0, second=0):
    """An instant of the business day, by the UTC clock."""
    return dt.datetime(2025, 4, 10, hour, minute, second)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def checks(spark):
    return spark.createDataFrame([
        ("2", "f1", "C1", "ann", at(1), DAY), ("1", "p1", "C2", "ann", at(3), DAY), ("2", "f2", "C1", "ann", at(5), DAY),
        ("2", "f4", "C1", "bob", at(1), DAY), ("2", "f3", "C1", "bob", at(1), DAY),
        ("2", "f5", "C1", "cat", at(2), DAY), ("1", "p2", "C1", "cat", at(2), DAY),
        ("2", "f6", None, None, at(2), DAY), ("1", "p3", "C9", None, at(3), DAY)], CHECKS)


def test_food_after_failed_check(spark, checks):
    taken = spark.createDataFrame([
        ("before", "ann", "0", at(0, 30)), ("failed", "ann", "0", at(2)), ("passed", "ann", "0", at(4)),
        ("again", "ann", "0", at(5)), ("two at once", "bob", "0", at(1)), ("cleared at once", "cat", "0", at(6)),
        ("removed", "bob", "1", at(3)), ("no time", "bob", "0", None), ("nobody", None, "0", at(3)),
        ("next day", "bob", "0", at(17)), ("unchecked", "dan", "0", at(3))],
        "id string, person_id string, del_flag string, start_date timestamp")
    schools = spark.createDataFrame([("ann", "S1")], "id string, organ_no string")
    expected = [("again", "ann", DAY, at(5), "S1", "f2", at(5)), ("failed", "ann", DAY, at(2), "S1", "f1", at(1)),
                ("two at once", "bob", DAY, at(1), None, "f3", at(1))]
    assert rows(followup.food_after_failed_check(checks, taken, schools)) == expected


def test_failed_check_followup(spark, checks):
    failed = checks.where("flag = '2'").selectExpr("*", "'2' as type", "'' as hand_info", "'' as enquiry_item")

    def change(offset, check_id, op, audit):
        after = {"id": check_id, "audit": audit, "audit_message": "seen"}
        return "k", json.dumps({"op": op, "before": None, "after": after}), 0, offset, at(8 + offset)

    records = [change(0, "f1", "c", "1"), change(1, "f1", "u", ""), change(2, "f1", "u", "1"), change(3, "f1", "u", "2")]
    log = spark.createDataFrame(records[::-1] + records,
                                "key string, value string, partition int, offset bigint, timestamp timestamp")
    state = spark.createDataFrame([("f1", "2", "seen")], "id string, audit string, audit_message string")
    org = spark.createDataFrame([("C1", "S1")], "restaurant_id string, organ_no string")
    out = followup.failed_check_followup(failed, checks, log, state, org)
    found = {r.id: (r.organ_no, r.passed_ts, r.reviewed_ts, r.audit) for r in out.collect()}
    assert out.count() == 6 and found == {
        "f1": ("S1", at(3), at(10), "2"), "f2": ("S1", None, None, None), "f3": ("S1", None, None, None),
        "f4": ("S1", None, None, None), "f5": ("S1", None, None, None), "f6": (None, None, None, None)}


def test_kpi_coverage(spark, checks):
    taken = spark.createDataFrame([("s1", "ann", DAY), ("s1", "ann", DAY), ("s2", "bob", DAY), ("s3", "gone", DAY),
                                   ("s4", None, DAY), ("s1", "bob", DAY)], "id string, person_id string, biz_date date")
    headers = spark.createDataFrame([("d1", "C2", DAY), ("d2", "C8", DAY)], "id string, catering_id string, biz_date date")
    staff = spark.createDataFrame([("ann", "C1"), ("ann", "C1"), ("bob", None)], "id string, catering_id string")
    org = spark.createDataFrame([("C1", "S1"), ("C2", None)], "restaurant_id string, organ_no string")
    assert rows(followup.kpi_coverage(checks, taken, headers, staff, org)) == [
        ("check", DAY, "counted", 6), ("check", DAY, "no_school", 1), ("check", DAY, "unknown_canteen", 2),
        ("delivery", DAY, "no_school", 1), ("delivery", DAY, "unknown_canteen", 1),
        ("sample", DAY, "counted", 1), ("sample", DAY, "unknown_canteen", 2), ("sample", DAY, "unknown_person", 2)]


def test_supplier_quality(spark):
    current = spark.createDataFrame([("d1", "A", "3"), ("d2", "A", "2"), ("d3", None, "3"), ("d4", "B", "1")],
                                    "id string, supplier_name string, status string")
    lines = spark.createDataFrame([
        ("d1", "1", "5.00", "10.00"), ("d1", "1", "10.00", "9.50"), ("d1", "1", None, "1.00"), ("d1", "0", "1", "1"),
        ("d1", "", "1", "1"), ("d1", None, "1", "1"), ("d2", "1", "1", "1"), ("gone", "1", "1", "1")],
        "distribution_id string, valid_result string, valid_quantity string, distribution_quantity string")
    assert rows(deliveries.supplier_quality(current, lines)) == [
        ("A", 2, 1, 4, 3, 2, 50.0, 75.0, 66.67), (None, 1, 1, 0, 0, 0, 100.0, 0.0, 0.0)]


HISTORY = {"01": {"a": "x", "b": "x"}, "02": {"a": "x", "b": "x "}, "04": {"b": "x "}, "05": {"a": "x", "b": "x", "c": "new"}}


def snapshot(spark, dates):
    return spark.createDataFrame([(d, "dim", k, v) for d in dates for k, v in HISTORY[d].items()],
                                 "dt string, dim string, key string, value string")


def test_history_has_one_row_per_unbroken_run(spark):
    found = rows(history.validity_history(snapshot(spark, HISTORY), list(HISTORY)))
    assert found == sorted([
        ("dim", "a", "01", "04", "x"), ("dim", "a", "05", None, "x"), ("dim", "b", "01", "02", "x"),
        ("dim", "b", "02", "05", "x "), ("dim", "b", "05", None, "x"), ("dim", "c", "05", None, "new")], key=repr)
    for date, values in HISTORY.items():  # the rows valid on a date are that date's dimension
        assert {key: value for _, key, start, end, value in found if start <= date and (end is None or date < end)} == values


def test_one_more_snapshot_equals_a_rebuild(spark):
    dates = list(HISTORY)
    table = history.validity_history(snapshot(spark, dates[:1]), dates[:1])
    for i in range(1, len(dates)):
        table = history.extended_history(table, snapshot(spark, [dates[i]]), dates[i])
        assert rows(table) == rows(history.validity_history(snapshot(spark, dates[:i + 1]), dates[:i + 1]))


def test_sample_schools(spark):
    def collected(offset, sample_id, person, canteen):
        after = {"id": sample_id, "person_id": person, "catering_id": canteen, "status": 2, "del_flag": "0", "servings": 2,
                 "modify_date": "2025-04-10T03:00:00Z"}
        return "k", json.dumps({"op": "u", "before": None, "after": after}), 0, offset, at(4)

    records = spark.createDataFrame(
        [collected(0, "stays", "ann", "C1"), collected(1, "moves", "bob", "C1"), collected(2, "lost", "gone", "C7"),
         collected(3, "stays", "ann", "C1")], "key string, value string, partition int, offset bigint, timestamp timestamp")
    staff = spark.createDataFrame([("ann", "C1"), ("bob", "C2")], "id string, catering_id string")
    info = spark.createDataFrame([("20250409", "C1", "S1", "N"), ("20250410", "C1", "S3", "N"), ("20250428", "C1", "S1", "N"),
                                  ("20250428", "C2", "S2", "M")],
                                 "dt string, restaurant_id string, organ_no string, organ_name string")
    now = info.where("dt = '20250428'")
    out = history.sample_schools(records, staff, info, now)
    assert rows(out) == sorted([
        ("stays", "ann", DAY, "C1", "S1", "C1", "S1", False), ("moves", "bob", DAY, "C1", "S1", "C2", "S2", True),
        ("lost", "gone", DAY, "C7", None, None, None, False)], key=repr)
    # Samples with a school today are those that the district headline counts.
    org = dimensions.staff_org(staff.selectExpr("*", "'20250428' as dt"), now)
    assert samples.sample_summary(samples.sample_facts(records), org).first().getCnt == out.where("school_now is not null").count()
