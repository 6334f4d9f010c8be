"""One unusable value costs its own record, not the job."""

import os
import time
from datetime import datetime

from canteenwatch import jobs
from canteenwatch.functions.time import utc_instant
from canteenwatch.plans import checks, samples

RECORDS = "partition int, offset long, timestamp timestamp, key string, value string"


def records(spark, values):
    rows = [(0, i, datetime(2025, 4, 2), None, value) for i, value in enumerate(values)]
    return spark.createDataFrame(rows, RECORDS)


def check(row_id, sign_time, op='"c"'):
    return (f'{{"op":{op},"after":{{"id":"{row_id}","catering_id":"k","safeter_id":"s",'
            f'"sign_type":"1","sign_time":{sign_time}}}}}')


def test_fixed_instants_do_not_follow_the_machine(spark):
    zone = os.environ.get("TZ")
    os.environ["TZ"] = "Asia/Shanghai"
    time.tzset()
    try:
        text = spark.range(1).select(utc_instant(datetime(2025, 4, 20, 4)).cast("string").alias("t")).first().t
    finally:
        os.environ.pop("TZ") if zone is None else os.environ.update(TZ=zone)
        time.tzset()
    assert text == "2025-04-20 04:00:00"


def test_day_without_known_staff_counts_zero(spark):
    facts = spark.createDataFrame([("1", "k", None, datetime(2025, 4, 2).date())],
                                  "flag string, catering_id string, safeter_id string, biz_date date")
    org = spark.createDataFrame([("k", "school", "School")], "restaurant_id string, organ_no string, organ_name string")
    staff = spark.createDataFrame([("k", 4)], "id string, staff_num long")
    row = checks.check_summary(facts, staff, org).first()
    assert (row.staffNum, row.checkNum, row.execRate, row.passRate) == (4, 0, 0.0, None)


def test_topic_without_usable_records(spark, scratch):
    # Made-up records: one passed check, and an abnormal topic that holds only a tombstone
    records(spark, [check("a", 1743580800000)]).write.parquet(f"{scratch}/normal_check_cdc.parquet")
    records(spark, [None]).write.parquet(f"{scratch}/abnormal_check_cdc.parquet")
    for topic in ("delivery_cdc", "delivery_line_cdc"):
        records(spark, [None]).write.parquet(f"{scratch}/{topic}.parquet")
    spark.createDataFrame([], "id string, title string, sort_no int, del_flag string").write.parquet(
        f"{scratch}/enquiry_item.parquet")
    assert [(r.flag, r.id) for r in jobs.check_etl(spark, scratch).collect()] == [("1", "a")]
    assert jobs.delivery_etl(spark, scratch).collect() == []


def test_sample_without_id_is_in_no_count(spark):
    facts = spark.createDataFrame(
        [(sample_id, "p", 2, datetime(2025, 4, 1), datetime(2025, 4, 4), datetime(2025, 4, 4).date())
         for sample_id in ("s", None)],
        "id string, person_id string, servings int, start_date timestamp, end_date timestamp, biz_date date")
    row = samples.sample_summary(facts, spark.createDataFrame([("p", "school")], "id string, organ_no string")).first()
    assert (row.getCnt, row.standardRate) == (1, 100.0)
