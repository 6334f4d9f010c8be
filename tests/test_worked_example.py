"""A small district worked out by hand, run through every KPI plan.

All ids, names and records are made up for the test.  Every fact falls on
business day 2022-05-06 (UTC+8).
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from canteenwatch.plans import checks, deliveries, dimensions, samples

DAY = dt.date(2022, 5, 6)
DT = "20220505"
AT = dt.datetime(2022, 5, 6, 2, 0, 0)          # a UTC instant on the business day
WALL_MS = int((AT + dt.timedelta(hours=8)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def records(spark, rows):
    """CDC records from (op, after) pairs, one offset each."""
    out = []
    for i, (op, after) in enumerate(rows):
        value = json.dumps({"before": None, "after": after, "op": op}, ensure_ascii=False)
        out.append((json.dumps({"id": after.get("id", str(i))}), value, 0, i, AT))
    return spark.createDataFrame(out, "key string, value string, partition int, offset bigint, timestamp timestamp")


@pytest.fixture(scope="module")
def dims(spark):
    schools = [("S1", "North"), ("S2", "South"), ("S3", "East"), ("S4", None)]
    canteens = [("C1", "S1", "D1"), ("C2", "S1", "D1"), ("C3", "S2", "D1"), ("C4", "S3", "D1"),
                ("C5", "S4", "D1"), ("C6", "S2", "D2")]
    org = [("C1", "S1", "North"), ("C2", "S1", "North"), ("C3", "S2", "South"), ("C4", "S3", "East"),
           ("C5", None, None), ("C6", "S2", "South")]
    staff = [("P1", "C1", "1", "1", "0"), ("P2", "C1", "2", "1", "0"), ("P3", "C2", "4", "1", "0"),
             ("P4", "C2", "5", "1", "0"), ("P5", "C3", "1", "1", "0"), ("P6", "C3", "1", "1", "0"),
             ("P7", "C4", "1", "1", "0"), ("P8", "C4", "3", "1", "0"), ("P9", "C5", "1", "1", "0"),
             ("P10", "C6", "1", "1", "0"), ("P11", "C1", "1", "1", "1"), ("P12", "C1", "1", "0", "0")]
    school = spark.createDataFrame([(i, n, DT) for i, n in schools], "id string, name string, dt string")
    canteen = spark.createDataFrame([(i, s, d, "1", "0", DT) for i, s, d in canteens],
                                    "id string, school_id string, superior_id string, status string, "
                                    "del_flag string, dt string")
    info = spark.createDataFrame([(*r, DT) for r in org],
                                 "restaurant_id string, organ_no string, organ_name string, dt string")
    people = spark.createDataFrame([(*r, DT) for r in staff],
                                   "id string, catering_id string, job string, status string, del_flag string, "
                                   "dt string")
    hc = dimensions.headcount(people, canteen)
    org_df = dimensions.canteen_org(info)
    return {
        "canteen_school": dimensions.canteen_school(canteen, school).drop("dt"),
        "headcount": hc.drop("dt"),
        "org": org_df.drop("dt"),
        "staff_org": dimensions.staff_org(people, info).drop("dt"),
        "school_headcount": dimensions.school_headcount(hc, org_df).drop("dt"),
    }


def test_dimensions(dims):
    assert dims["canteen_school"].count() == 5
    assert {r["catering_id"]: r["staff_num"] for r in dims["headcount"].collect()} == \
        {"C1": 2, "C2": 2, "C3": 2, "C4": 1, "C5": 1}
    assert dims["org"].count() == 6
    assert dims["staff_org"].count() == 11


def check_records(spark):
    def normal(i, canteen, person, sign_type):
        return {"id": f"N{i}", "catering_id": canteen, "safeter_id": person, "sign_time": WALL_MS,
                "sign_type": sign_type, "temperature": "36.5"}
    normal_rows = [("c", normal(1, "C1", "P1", "1")), ("c", normal(2, "C1", "P1", 1)), ("c", normal(3, "C1", "P2", "1")),
                   ("c", normal(4, "C2", "P4", "0")), ("u", normal(5, "C3", "P6", "1")), ("c", normal(6, "C4", "P7", "1")),
                   ("c", normal(7, "C4", "P8", "1")), ("c", normal(8, "C5", "P9", "1"))]
    abnormal_rows = [("c", {"id": f"A{i}", "catering_id": c, "safeter_id": p, "sign_time": WALL_MS})
                     for i, (c, p) in enumerate([("C1", "P2"), ("C2", "P3"), ("C3", "P5")])]
    return records(spark, normal_rows), records(spark, abnormal_rows)


def test_check_kpis(spark, dims):
    normal, abnormal = check_records(spark)
    facts = checks.check_kpi_facts(normal, abnormal)
    summary = checks.check_summary(facts, dims["headcount"], dims["org"]).collect()
    assert [tuple(r) for r in summary] == [(DAY, 8, 6, 75.0, 66.67)]
    all_rows = {r["id"]: r for r in checks.check_by_school_all(facts, dims["org"], dims["school_headcount"]).collect()}
    assert (all_rows["S1"]["staffNum"], all_rows["S1"]["checkNum"], all_rows["S1"]["noPassNum"],
            all_rows["S1"]["execRate"], all_rows["S1"]["passRate"]) == (4, 3, 1, 75.0, 66.67)
    assert (all_rows["S2"]["execRate"], all_rows["S2"]["passRate"]) == (50.0, None)
    assert (all_rows["S3"]["execRate"], all_rows["S3"]["passRate"]) == (200.0, 100.0)
    published = checks.check_by_school(facts, dims["org"], dims["school_headcount"])
    assert [r["id"] for r in published.collect()] == ["S1"]
    board = checks.check_board(published).first()
    assert board["schools"] == 1 and json.loads(board["board"])[0]["schId"] == "North"


def sample_records(spark):
    def sample(sid, person, servings, status, deleted, start, end):
        return {"id": sid, "person_id": person, "servings": servings, "status": status, "del_flag": deleted,
                "start_date": start, "end_date": end, "create_date": start, "modify_date": "2022-05-06T03:00:00Z"}
    rows = [("u", sample("A", "P1", 3, 2, "0", "2022-05-04T02:00:00Z", "2022-05-06T02:00:00Z")),
            ("u", sample("A", "P1", 3, 2, "0", "2022-05-04T02:00:00Z", "2022-05-06T02:00:00Z")),
            ("u", sample("B", "P2", 2, 2, "0", "2022-05-04T02:00:00Z", "2022-05-06T01:59:59Z")),
            ("u", sample("B", "P2", "4", 2, "0", "2022-05-04T02:00:00Z", "2022-05-06T01:59:59Z")),
            ("u", sample("C", "P3", 3, 2, "0", "2022-05-04T02:00:00Z", None)),
            ("u", sample("D", "P5", 1, 2, "0", "2022-05-05T02:00:00Z", "2022-05-06T02:00:00Z")),
            ("u", sample("E", "P9", 7, 2, "0", "2022-05-03T02:00:00Z", "2022-05-06T02:00:00Z")),
            ("c", sample("F", "P1", 7, 2, "0", "2022-05-03T02:00:00Z", "2022-05-06T02:00:00Z")),
            ("u", sample("G", "P1", 7, 1, "0", "2022-05-03T02:00:00Z", None)),
            ("u", sample("H", "P1", 7, 2, "1", "2022-05-03T02:00:00Z", "2022-05-06T02:00:00Z"))]
    return records(spark, rows)


def test_sample_kpis(spark, dims):
    facts = samples.sample_facts(sample_records(spark))
    summary = samples.sample_summary(facts, dims["staff_org"]).collect()
    assert [tuple(r) for r in summary] == [(DAY, 13, 4, 25.0)]
    rows = {r["schId"]: r for r in samples.sample_by_school_all(facts, dims["staff_org"]).collect()}
    assert (rows["S1"]["sampleNum"], rows["S1"]["getCnt"], rows["S1"]["standardRate"]) == (12, 3, 33.33)
    assert (rows["S2"]["sampleNum"], rows["S2"]["getCnt"], rows["S2"]["standardRate"]) == (1, 1, None)
    assert [r["schId"] for r in samples.sample_by_school(facts, dims["staff_org"]).collect()] == ["S1"]


def delivery_records(spark):
    headers = [("u", "V1", "C1", 2), ("u", "V1", "C1", 3), ("u", "V2", "C2", 3), ("u", "V3", "C1", 2),
               ("u", "V4", "C3", 2), ("u", "V5", "C4", 3), ("u", "V6", "C5", 3), ("u", "V7", "C1", 1),
               ("c", "V8", "C1", 3)]
    lines = [("L1", "V1", "rice", 1, "10", "10"), ("L2", "V1", "pork", 1, "9", "10"), ("L3", "V1", "milk", 0, "5", "5"),
             ("L4", "V2", "rice", 1, "3", "5"), ("L5", "V2", "eggs", "1", "4", "5"), ("L6", "V3", "fish", 1, "1", "1"),
             ("L7", "V5", "tofu", 1, "1", "2"), ("L8", "V6", "salt", 1, "1", "1")]
    h = records(spark, [(op, {"id": i, "catering_id": c, "status": s}) for op, i, c, s in headers])
    ln = records(spark, [("u", {"id": i, "distribution_id": d, "distribution_sku_name": n, "valid_result": r,
                                "valid_quantity": vq, "distribution_quantity": dq}) for i, d, n, r, vq, dq in lines])
    return deliveries.delivery_etl(h), deliveries.delivery_line_clean(ln)


def test_delivery_kpis_both_rule_sets(spark, dims):
    headers, lines = delivery_records(spark)
    org = dims["org"]
    summary = deliveries.delivery_summary(headers, lines, org).collect()
    assert [tuple(r) for r in summary] == [(DAY, 60.0, 80.0, 75.0)]
    text_summary = deliveries.delivery_summary(headers, lines, org, compare="text").collect()
    assert [tuple(r) for r in text_summary] == [(DAY, 60.0, 80.0, 50.0)]
    ours = {r["schId"]: tuple(r)[3:] for r in deliveries.delivery_by_school(headers, lines, org).collect()}
    assert ours == {"S1": (66.67, 75.0, 66.67), "S2": (0.0, 0.0, 0.0), "S3": (100.0, 100.0, 100.0)}
    original = {r["schId"]: tuple(r)[3:] for r in
                deliveries.delivery_by_school(headers, lines, org, compare="text", all_short_as_zero=True).collect()}
    assert original == {"S1": (66.67, 75.0, 33.33), "S2": (0.0, 0.0, 0.0), "S3": (100.0, 100.0, 0.0)}
    short = {r["distribution_sku_name"]: r["shortfall"] for r in
             deliveries.delivery_shortfall_detail(headers, lines, org).where(F.col("organ_no") == "S1").collect()}
    assert {k: float(v) for k, v in short.items()} == {"pork": 1.0, "eggs": 1.0}
