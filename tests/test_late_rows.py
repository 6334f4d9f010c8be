"""Late records are reported once each, with the batch that first read them."""

import datetime as dt
import json

from canteenwatch.streaming.late_rows import USABLE, run_late_rows

# Made-up records of business day 2025-04-10 (UTC+8), which closes at 16:00 UTC.
DAY = dt.date(2025, 4, 10)
CLOSE = dt.datetime(2025, 4, 10, 16, 0, 0)
WALL_MS = int(dt.datetime(2025, 4, 10, 9, 0, tzinfo=dt.timezone.utc).timestamp() * 1000)


def check(offset, check_id, arrived, sign_time=WALL_MS, op="c"):
    after = {"id": check_id, "catering_id": "C1", "safeter_id": "P1", "sign_type": "1", "sign_time": str(sign_time)}
    return "k", json.dumps({"before": None, "after": after, "op": op}), 0, offset, arrived


def write(spark, path, rows):
    spark.createDataFrame(rows, "key string, value string, partition int, offset bigint, timestamp timestamp"
                          ).coalesce(1).write.mode("append").parquet(path)


def test_each_late_record_once_across_batches_and_restarts(spark, scratch):
    sources = {topic: f"{scratch}/in/{topic}" for topic in USABLE}
    hour = dt.timedelta(hours=1)
    first = [check(0, "a", CLOSE - hour), check(1, "a", CLOSE + hour), check(2, "b", CLOSE + dt.timedelta(seconds=3)),
             check(3, "c", CLOSE + 2 * hour, sign_time="soon"), check(4, "d", CLOSE + 2 * hour, op="u")]
    for path in sources.values():
        write(spark, path, first[:1] if "sample" in path else first)
    run_late_rows(spark, sources, f"{scratch}/work")
    write(spark, sources["normal_check_cdc"], [first[1], check(5, "e", CLOSE + 3 * hour)])
    job = run_late_rows(spark, sources, f"{scratch}/work")

    event = dt.datetime(2025, 4, 10, 1, 0)
    late = sorted(map(tuple, job.late_rows().collect()))
    assert late == [
        ("abnormal_check_cdc", 0, 1, 0, "a", DAY, event, CLOSE + hour, 1.0),
        ("normal_check_cdc", 0, 1, 0, "a", DAY, event, CLOSE + hour, 1.0),
        ("normal_check_cdc", 0, 5, 1, "e", DAY, event, CLOSE + 3 * hour, 3.0)]
    assert sorted(map(tuple, job.batch_counts().collect())) == [
        ("abnormal_check_cdc", 0, 2, 1), ("normal_check_cdc", 0, 2, 1), ("normal_check_cdc", 1, 0, 1)]
