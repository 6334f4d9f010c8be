"""Daily health checks: cleaning, the merged fact table and check KPIs.

A normal check (flag '1') is a passed start-of-shift check; an abnormal
check (flag '2') is a failed one.  ``checked`` counts distinct staff with any
check that day, ``passed`` those with at least one normal check, whatever
the order of their checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canteenwatch.functions import findings
from canteenwatch.functions.numbers import pct, whole_number
from canteenwatch.functions.time import business_date, day_end, hours_between, usable_millis, wall_millis_to_instant
from canteenwatch.operators.board import collect_board
from canteenwatch.operators.counting import distinct_counts
from canteenwatch.operators.latest import latest_by_key
from canteenwatch.operators.lookup import label_codes
from canteenwatch.sources.cdc import is_upsert, parse_changes

# Order that decides which of several kept records of one id wins.
RECORD_ORDER = ["timestamp", "partition", "offset"]

CHECK_ETL_COLUMNS = ["flag", "id", "catering_id", "safeter_id", "event_ts", "biz_date", "temperature",
                     "face_erro_item", "hand_erro_item", "ask_erro_item", "rectification_results", "err_photo"]


def is_normal_check() -> Column:
    """Whether a parsed change inserts a start-of-shift check."""
    return is_abnormal_check() & (F.col("after.sign_type") == "1")


def is_abnormal_check() -> Column:
    """Whether a parsed change of the abnormal topic inserts a check (there is no shift test)."""
    return is_upsert(["c"])


def sign_millis() -> Column:
    return usable_millis(whole_number(F.col("after.sign_time")))


def _versions(kept: DataFrame) -> DataFrame:
    return kept.select("partition", "offset", "timestamp", "value", "after.*", sign_millis().alias("sign_ms"))


def normal_check_versions(records: DataFrame) -> DataFrame:
    """Kept normal-check records: inserts of start-of-shift checks, with ``sign_ms``."""
    return _versions(parse_changes(records, "normal_check_cdc").where(is_normal_check()))


def abnormal_check_versions(records: DataFrame) -> DataFrame:
    """Kept abnormal-check records: every insert, with ``sign_ms``."""
    return _versions(parse_changes(records, "abnormal_check_cdc").where(is_abnormal_check()))


def _latest(versions: DataFrame, payload) -> DataFrame:
    usable = versions.where(F.col("sign_ms").isNotNull())
    latest = latest_by_key(usable, ["id"], RECORD_ORDER, payload)
    event_ts = wall_millis_to_instant(F.col("sign_ms"))
    return latest.withColumn("event_ts", event_ts).withColumn("biz_date", business_date(F.col("event_ts")))


def normal_check_clean(records: DataFrame) -> DataFrame:
    """One row per start-of-shift check id with its true event time and business day."""
    rows = _latest(normal_check_versions(records),
                   ["catering_id", "safeter_id", "device_no", "sign_ms", "sign_type", "temperature"])
    return rows.select("id", "catering_id", "safeter_id", "device_no", "event_ts", "biz_date", "sign_type",
                       F.coalesce("temperature", F.lit("")).alias("temperature"))


def abnormal_check_decoded(records: DataFrame, enquiry_items: DataFrame) -> DataFrame:
    """Latest abnormal check per id with decoded findings and the raw label arrays.

    Adds ``hand_label_list`` (hand labels, no prefix) and ``symptom_label_list``
    besides the cleaned text columns.
    """
    rows = _latest(abnormal_check_versions(records),
                   ["catering_id", "safeter_id", "device_no", "sign_ms", "type", "temperature", "fhand", "bhand",
                    "description", "audit", "fhand_info", "bhand_info", "enquiry_item"])
    rows = rows.withColumn("_symptom_codes", findings.finding_keys(F.col("enquiry_item")))
    rows = label_codes(rows, "id", "_symptom_codes", enquiry_items, "id", "title", "symptom_label_list")
    return rows.select(
        "id", "catering_id", "safeter_id", "device_no", "event_ts", "biz_date", "type", "temperature",
        findings.photo_pair(F.col("fhand"), F.col("bhand")).alias("hand_photo"),
        F.coalesce("description", F.lit("")).alias("description"),
        findings.hand_info(F.col("fhand_info"), F.col("bhand_info")).alias("hand_info"),
        findings.symptom_text(F.col("symptom_label_list")).alias("enquiry_item"),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.lit("").alias("audit_message"),
        findings.hand_labels(F.col("fhand_info"), F.col("bhand_info")).alias("hand_label_list"),
        F.coalesce("symptom_label_list", F.array().cast("array<string>")).alias("symptom_label_list"),
    )


ABNORMAL_CLEAN_COLUMNS = ["id", "catering_id", "safeter_id", "device_no", "event_ts", "biz_date", "type",
                          "temperature", "hand_photo", "description", "hand_info", "enquiry_item", "audit",
                          "audit_message"]


def abnormal_check_clean(records: DataFrame, enquiry_items: DataFrame) -> DataFrame:
    """One row per abnormal check id: true time, photo pair, decoded findings.

    Reviews arrive later as updates and do not change the row.
    """
    return abnormal_check_decoded(records, enquiry_items).select(*ABNORMAL_CLEAN_COLUMNS)


def merge_check_facts(normal_clean: DataFrame, abnormal_clean: DataFrame) -> DataFrame:
    """Union of cleaned normal (flag '1') and abnormal (flag '2') checks in the published layout."""
    normal = normal_clean.select(
        F.lit("1").alias("flag"), "id", "catering_id", "safeter_id", "event_ts", "biz_date", "temperature",
        F.lit("").alias("face_erro_item"), F.lit("").alias("hand_erro_item"), F.lit("").alias("ask_erro_item"),
        F.lit("").alias("rectification_results"), F.lit("").alias("err_photo"))
    abnormal = abnormal_clean.select(
        F.lit("2").alias("flag"), "id", "catering_id", "safeter_id", "event_ts", "biz_date", "temperature",
        F.lit("").alias("face_erro_item"), F.col("hand_info").alias("hand_erro_item"),
        F.col("enquiry_item").alias("ask_erro_item"), F.lit("").alias("rectification_results"),
        F.col("hand_photo").alias("err_photo"))
    return normal.unionByName(abnormal)


def check_facts(normal_records: DataFrame, abnormal_records: DataFrame, enquiry_items: DataFrame) -> DataFrame:
    """Merged daily check facts (flag '1' normal, '2' abnormal) in the published column layout."""
    return merge_check_facts(normal_check_clean(normal_records), abnormal_check_clean(abnormal_records, enquiry_items))


def check_kpi_facts(normal_records: DataFrame, abnormal_records: DataFrame) -> DataFrame:
    """The narrow fact columns KPIs read: ``flag, id, catering_id, safeter_id, event_ts, biz_date``.

    Same rows as ``check_facts`` without decoding findings, so the per-id
    deduplication shuffles only what the counts need.
    """
    cols = ["catering_id", "safeter_id", "sign_ms"]
    normal = _latest(normal_check_versions(normal_records), cols).withColumn("flag", F.lit("1"))
    abnormal = _latest(abnormal_check_versions(abnormal_records), cols).withColumn("flag", F.lit("2"))
    keep = ["flag", "id", "catering_id", "safeter_id", "event_ts", "biz_date"]
    return normal.select(*keep).unionByName(abnormal.select(*keep))


def staff_day(facts: DataFrame, by_day: bool = True) -> DataFrame:
    """Pre-aggregate facts to one row per (day, canteen, staff) with ``passed``.

    Counting distinct staff needs nothing finer, and this cuts the rows that
    reach the school join to about one per person and day.
    """
    keys = (["biz_date"] if by_day else []) + ["catering_id", "safeter_id"]
    return facts.groupBy(*keys).agg(F.max(F.col("flag") == "1").alias("passed"))


def _in_scope(staff_days: DataFrame, org: DataFrame) -> DataFrame:
    mapped = org.where(F.col("organ_no").isNotNull()).select(
        F.col("restaurant_id").alias("catering_id"), "organ_no")
    return staff_days.join(mapped, "catering_id")


def _counts(df: DataFrame, keys) -> DataFrame:
    return distinct_counts(df, keys, "safeter_id", "checked", {"passed": F.col("passed")})


def _district_staff(headcount_df: DataFrame) -> DataFrame:
    # A one-row total, attached to every day with a broadcast of that row.
    return headcount_df.agg(F.sum("staff_num").cast("bigint").alias("staffNum"))


def summary_rates(daily: DataFrame, headcount_df: DataFrame, keys) -> DataFrame:
    """The headline of each of ``keys`` from its people ``checked`` and ``passed``."""
    out = daily.crossJoin(F.broadcast(_district_staff(headcount_df)))
    out = out.select(*keys, "staffNum", F.col("checked").cast("bigint").alias("checkNum"),
                     pct(F.col("checked"), F.coalesce(F.col("staffNum"), F.lit(1))).alias("execRate"),
                     pct(F.col("passed"), F.col("checked")).alias("passRate"))
    gate = ~(F.coalesce(F.col("execRate") > 100, F.lit(False)) | F.coalesce(F.col("passRate") > 100, F.lit(False)))
    return out.where(gate)


def check_summary(facts: DataFrame, headcount_df: DataFrame, org: DataFrame) -> DataFrame:
    """District headline per day: ``biz_date, staffNum, checkNum, execRate, passRate``.

    ``staffNum`` sums the whole district's headcount, canteens without a
    school included; a day with a rate above 100 is withheld.
    """
    daily = _counts(_in_scope(staff_day(facts), org), ["biz_date"])
    return summary_rates(daily, headcount_df, ["biz_date"])


def check_summary_since_start(facts: DataFrame, headcount_df: DataFrame, org: DataFrame) -> DataFrame:
    """The district headline over the whole span, with no daily reset."""
    scoped = _in_scope(staff_day(facts, by_day=False), org)
    total = _counts(scoped, []).where(F.col("checked") > 0)
    return summary_rates(total, headcount_df, [])


def school_name_map(org: DataFrame) -> DataFrame:
    """One name per school: the greatest spelling among its canteens (``organ_no, organ_name``)."""
    return (org.where(F.col("organ_no").isNotNull())
            .groupBy("organ_no").agg(F.max("organ_name").alias("organ_name")))


def check_by_school_all(facts: DataFrame, org: DataFrame, school_staff: DataFrame) -> DataFrame:
    """Per-school daily rows before withholding.

    ``biz_date, id, schId, staffNum, checkNum, noPassNum, execRate, passRate``;
    a person checked at canteens of two schools counts at both.
    """
    counts = _counts(_in_scope(staff_day(facts), org), ["biz_date", "organ_no"])
    return school_rates(counts, org, school_staff, ["biz_date"])


def school_rates(counts: DataFrame, org: DataFrame, school_staff: DataFrame, keys) -> DataFrame:
    """School rows from the people ``checked`` and ``passed`` at each ``organ_no`` and ``keys``."""
    out = (counts.where(F.col("checked") > 0).join(school_staff, "organ_no", "left")
           .join(school_name_map(org), "organ_no", "left"))
    passed = F.col("passed")
    return out.select(
        *keys, F.col("organ_no").alias("id"), F.col("organ_name").alias("schId"),
        F.col("staff_num").cast("bigint").alias("staffNum"), F.col("checked").cast("bigint").alias("checkNum"),
        (F.col("checked") - passed).cast("bigint").alias("noPassNum"),
        pct(F.col("checked"), F.col("staff_num")).alias("execRate"),
        F.when(passed > 0, pct(passed, F.col("checked"))).alias("passRate"))


def published_school_rows(rows: DataFrame) -> DataFrame:
    """Withhold rows with a null or implausible rate, or a negative failure count."""
    ok = (F.col("execRate").isNotNull() & F.col("passRate").isNotNull() & (F.col("execRate") <= 100)
          & (F.col("passRate") <= 100) & (F.col("noPassNum") >= 0))
    return rows.where(ok)


def check_by_school(facts: DataFrame, org: DataFrame, school_staff: DataFrame) -> DataFrame:
    """Published per-school daily check rows."""
    return published_school_rows(check_by_school_all(facts, org, school_staff))


BOARD_FIELDS = ["schId", "id", "staffNum", "checkNum", "noPassNum", "execRate", "passRate"]


def check_board(school_rows: DataFrame) -> DataFrame:
    """One JSON array per day of the published school rows, ascending by school id."""
    return collect_board(school_rows, "biz_date", "id", {f: F.col(f) for f in BOARD_FIELDS})


def never_passed_staff(facts: DataFrame, org: DataFrame) -> DataFrame:
    """Per school and day, staff with a failed check there and no passed check anywhere that day."""
    passed_anywhere = (facts.where(F.col("flag") == "1")
                       .select("biz_date", "safeter_id").distinct())
    failed = staff_day(facts.where(F.col("flag") == "2"))
    scoped = _in_scope(failed, org).join(passed_anywhere, ["biz_date", "safeter_id"], "left_anti")
    return (scoped.groupBy("biz_date", "organ_no")
            .agg(F.countDistinct("safeter_id").alias("never_passed"))
            .where(F.col("never_passed") > 0))


def staff_daily_check_status(facts: DataFrame) -> DataFrame:
    """Per staff member and day: normal and abnormal check counts, first check, passed."""
    # Facts hold one row per (flag, id), so counting rows counts distinct ids
    # without expanding rows for two distinct aggregates.
    out = facts.groupBy("biz_date", "safeter_id").agg(
        F.count(F.when((F.col("flag") == "1") & F.col("id").isNotNull(), F.lit(1))).alias("normal_checks"),
        F.count(F.when((F.col("flag") == "2") & F.col("id").isNotNull(), F.lit(1))).alias("abnormal_checks"),
        F.min("event_ts").alias("first_check"))
    return out.withColumn("passed", F.col("normal_checks") > 0)


def unchecked_staff(facts: DataFrame, counted_staff: DataFrame) -> DataFrame:
    """Per day with any check, the staff who had to check and did not.

    The days form a one-row array attached to each counted staff member, so
    the output grows with staff times days, as the report itself does.
    """
    days = facts.agg(F.collect_set("biz_date").alias("days"))
    expected = (counted_staff.crossJoin(F.broadcast(days))
                .select(F.explode("days").alias("biz_date"), F.col("id").alias("staff_id"), "catering_id"))
    seen = facts.select("biz_date", F.col("safeter_id").alias("staff_id")).distinct()
    return expected.join(seen, ["biz_date", "staff_id"], "left_anti")


def finding_counts_by_school(decoded: DataFrame, org: DataFrame) -> DataFrame:
    """Per school, day, kind ('hand' or 'symptom') and label: distinct checks carrying it."""
    mapped = org.where(F.col("organ_no").isNotNull()).select(F.col("restaurant_id").alias("catering_id"), "organ_no")
    scoped = decoded.join(mapped, "catering_id")
    hand = scoped.select("biz_date", "organ_no", "id", F.lit("hand").alias("kind"),
                         F.explode("hand_label_list").alias("label"))
    symptom = scoped.select("biz_date", "organ_no", "id", F.lit("symptom").alias("kind"),
                            F.explode("symptom_label_list").alias("label"))
    return (hand.unionByName(symptom)
            .groupBy("biz_date", "organ_no", "kind", "label")
            .agg(F.countDistinct("id").alias("checks")))


def check_arrivals(normal_records: DataFrame, abnormal_records: DataFrame) -> DataFrame:
    """Earliest record time of each kept check id: ``flag, id, arrived``."""
    normal = normal_check_versions(normal_records).where(F.col("sign_ms").isNotNull()).withColumn("flag", F.lit("1"))
    abnormal = (abnormal_check_versions(abnormal_records).where(F.col("sign_ms").isNotNull())
                .withColumn("flag", F.lit("2")))
    both = normal.select("flag", "id", "timestamp").unionByName(abnormal.select("flag", "id", "timestamp"))
    return both.groupBy("flag", "id").agg(F.min("timestamp").alias("arrived"))


def late_fact_report(facts: DataFrame, arrivals: DataFrame, lateness_hours: float = 0.0) -> DataFrame:
    """Facts whose first record arrived more than ``lateness_hours`` after their day closed."""
    close = day_end(F.col("biz_date"))
    joined = facts.select("flag", "id", "biz_date", "event_ts").join(arrivals, ["flag", "id"])
    late = hours_between(close, F.col("arrived"))
    return (joined.withColumn("hours_after_close", late)
            .where(F.col("hours_after_close") > F.lit(float(lateness_hours)))
            .select("flag", "id", "biz_date", "event_ts", "arrived", "hours_after_close"))
