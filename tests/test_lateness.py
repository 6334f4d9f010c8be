"""The streaming fact store drops a fact whose record arrived too long after its day closed."""

import datetime as dt

from canteenwatch.streaming.store import FactStore


def test_lateness_is_judged_per_record(spark, scratch):
    # Made-up facts of business day 2025-04-10 (UTC+8), which closes at 2025-04-10 16:00 UTC.
    day = dt.date(2025, 4, 10)
    rows = [("on_time", dt.datetime(2025, 4, 10, 15, 0), day),
            ("just_after", dt.datetime(2025, 4, 10, 16, 0, 2), day),
            ("hours_late", dt.datetime(2025, 4, 11, 3, 0), day)]
    df = spark.createDataFrame([(i, ts, ts, d) for i, ts, d in rows],
                               "id string, timestamp timestamp, event_ts timestamp, biz_date date")
    short = FactStore(spark, f"{scratch}/short")
    short.append("t", 0, df, lateness_hours=3.0 / 3600.0)
    assert sorted(r["id"] for r in short.versions("t").collect()) == ["just_after", "on_time"]
    long = FactStore(spark, f"{scratch}/long")
    assert long.append("t", 0, df, lateness_hours=48.0) == [day]
    assert long.versions("t").count() == 3
