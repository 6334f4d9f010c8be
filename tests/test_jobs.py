"""Job-level laws: round trips, log folding, and reruns that leave stored tables unchanged."""

import datetime as dt

from pyspark.sql import functions as F

from canteenwatch import jobs
from canteenwatch.sinks.tables import KeyedTable
from canteenwatch.sources.tables import Tables
from canteenwatch.plans import state


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_messages_parse_back_to_the_clean_rows(spark, data_root):
    base = f"{data_root}/odd"
    parsed = jobs.csv_message_parse(spark, base)
    clean = jobs.abnormal_check_clean(spark, base)
    expected = clean.select("id", "catering_id", "safeter_id", "device_no", F.unix_millis("event_ts").alias("sign_ms"),
                            "type", "temperature", "hand_photo", "description", "hand_info", "enquiry_item", "audit",
                            "audit_message")
    assert rows(parsed) == rows(expected)


def test_folded_dimension_log_equals_the_last_refresh(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    folded = jobs.dimension_log_state(spark, base)
    last = rows(jobs.dimension_refresh(spark, base, as_of=dt.date(2025, 4, 29), out_dir=f"{scratch}/dims"))
    assert rows(folded) == sorted((r for r in last if r[2] is not None), key=repr)
    again = jobs.dimension_refresh(spark, base, as_of=dt.date(2025, 4, 29), out_dir=f"{scratch}/dims")
    assert rows(again) == last


def test_keyed_merge_is_idempotent_and_incremental(spark, data_root, scratch):
    records = Tables(spark, f"{data_root}/odd").topic("delivery_cdc")
    fields = ["id", "catering_id", "status", "accept_time", "create_time"]
    log = state.change_log(records, "delivery_cdc").select("_kid", "_upsert", "offset", "partition", "timestamp", *fields)
    whole = state.current_rows(state.change_log(records, "delivery_cdc"), state.TOPIC_FIELDS["delivery_cdc"])
    table = KeyedTable(spark, f"{scratch}/state", "_kid", "offset")
    cut = records.agg(F.percentile_approx("offset", 0.5)).first()[0]
    for part in (log.where(F.col("offset") <= cut), log.where(F.col("offset") > cut)):
        table.merge(part.drop("partition"))
    merged = table.current()
    table.merge(log.where(F.col("offset") > cut).drop("partition"))
    assert rows(table.current()) == rows(merged)
    assert rows(merged.select(*fields)) == rows(whole.select(*fields))


def test_backfill_rerun_gives_the_same_tables(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    first = rows(jobs.kpi_backfill(spark, base, out_dir=f"{scratch}/kpi"))
    second = rows(jobs.kpi_backfill(spark, base, out_dir=f"{scratch}/kpi"))
    assert first == second
    boards = spark.read.parquet(f"{scratch}/kpi/check/board")
    assert boards.groupBy("biz_date").count().where("count > 1").count() == 0
