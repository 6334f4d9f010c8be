"""What followed a failed health check, and which facts reach the published figures.

Events of one person and day are put in order once and looked up backwards or
forwards there, so no check is joined with every other event of its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canteenwatch.functions.time import business_date
from canteenwatch.sources.cdc import parse_changes


def food_after_failed_check(checks: DataFrame, current_samples: DataFrame, staff_org: DataFrame) -> DataFrame:
    """Samples taken by someone whose latest check of the day, up to then, had failed.

    ``id, person_id, biz_date, start_date, organ_no, check_id, failed_ts``. A pass at the
    instant of a failure clears the person; of failures at one instant the smallest id counts.
    """
    taken = current_samples.where("del_flag = '0' and start_date is not null and person_id is not null").select(
        "person_id", business_date(F.col("start_date")).alias("biz_date"), F.col("start_date").alias("at"),
        F.struct("id", "start_date").alias("sample"), F.lit(None).cast(
            "struct<failed: boolean, check_id: string, failed_ts: timestamp>").alias("check"))
    seen = checks.where("safeter_id is not null").select(
        F.col("safeter_id").alias("person_id"), "biz_date", F.col("event_ts").alias("at"),
        F.lit(None).cast("struct<id: string, start_date: timestamp>").alias("sample"),
        F.struct((F.col("flag") == "2").alias("failed"), F.col("id").alias("check_id"),
                 F.col("event_ts").alias("failed_ts")).alias("check"))
    # At one instant: failures from the largest id to the smallest, then passes, then samples.
    in_order = Window.partitionBy("person_id", "biz_date").orderBy(
        "at", F.col("sample").isNotNull(), ~F.col("check.failed"), F.col("check.check_id").desc())
    latest = taken.unionByName(seen).withColumn("last", F.last("check", ignorenulls=True).over(in_order.rowsBetween(
        Window.unboundedPreceding, 0)))
    at_risk = latest.where("sample is not null and last.failed")
    schools = staff_org.select(F.col("id").alias("person_id"), "organ_no")
    return at_risk.join(schools, "person_id", "left").select(
        "sample.id", "person_id", "biz_date", "sample.start_date", "organ_no", "last.check_id", "last.failed_ts")


def failed_check_followup(abnormal_clean: DataFrame, checks: DataFrame, abnormal_records: DataFrame,
                          review_state: DataFrame, org: DataFrame) -> DataFrame:
    """Every failed check with the person's next pass that day and its supervisor review."""
    columns = ["id", "biz_date", "catering_id", "safeter_id", "event_ts", "type", "hand_info", "enquiry_item"]
    failed = abnormal_clean.select(*columns, F.lit(None).cast("timestamp").alias("pass"), F.lit(True).alias("failure"))
    passed = checks.where("flag = '1' and safeter_id is not null").select(
        *[F.col(c) if c in ("biz_date", "safeter_id", "event_ts") else F.lit(None).cast("string").alias(c) for c in columns],
        F.col("event_ts").alias("pass"), F.lit(False).alias("failure"))
    # Latest first, and failures before passes of the same instant: what comes before a failure is later than it.
    backwards = Window.partitionBy("safeter_id", "biz_date").orderBy(
        F.col("event_ts").desc(), F.col("failure").desc()).rowsBetween(Window.unboundedPreceding, 0)
    known = failed.where("safeter_id is not null").unionByName(passed).withColumn(
        "passed_ts", F.last("pass", ignorenulls=True).over(backwards)).where("failure")
    unknown = failed.where("safeter_id is null").withColumn("passed_ts", F.col("pass"))
    reviewed = parse_changes(abnormal_records, "abnormal_check_cdc").where("op = 'u' and after.audit <> ''").groupBy(
        F.col("after.id").alias("id")).agg(F.min("timestamp").alias("reviewed_ts"))
    schools = org.select(F.col("restaurant_id").alias("catering_id"), "organ_no")
    return (known.unionByName(unknown).join(schools, "catering_id", "left").join(reviewed, "id", "left")
            .join(review_state.select("id", "audit", "audit_message"), "id", "left")
            .select("id", "biz_date", "organ_no", "safeter_id", "event_ts", "type", "hand_info", "enquiry_item",
                    "passed_ts", "reviewed_ts", "audit", "audit_message"))


def kpi_coverage(checks: DataFrame, sample_facts: DataFrame, delivery_headers: DataFrame, staff: DataFrame,
                 org: DataFrame) -> DataFrame:
    """``domain, biz_date, reason, facts``: how many facts reach a school, and why the others don't.

    The first reason that fits: 'unknown_person' (samples), 'unknown_canteen', 'no_school', else 'counted'.
    """
    people = staff.select(F.col("id").alias("person_id"), "catering_id", F.lit(True).alias("person")).dropDuplicates(
        ["person_id"])
    taken = sample_facts.select("id", "person_id", "biz_date").distinct().join(people, "person_id", "left")
    facts = (checks.select(F.lit("check").alias("domain"), "biz_date", "flag", "id", "catering_id", F.lit(True).alias("person"))
             .unionByName(taken.select(F.lit("sample").alias("domain"), "biz_date", F.lit("").alias("flag"), "id", "catering_id",
                                       F.coalesce("person", F.lit(False)).alias("person")))
             .unionByName(delivery_headers.select(F.lit("delivery").alias("domain"), "biz_date", F.lit("").alias("flag"), "id",
                                                  "catering_id", F.lit(True).alias("person"))))
    # One row per fact and canteen first, so that a busy canteen reaches the join reduced.
    facts = facts.distinct()
    canteens = org.select(F.col("restaurant_id").alias("catering_id"), "organ_no", F.lit(True).alias("known"))
    reason = (F.when(~F.col("person"), "unknown_person").when(F.col("known").isNull(), "unknown_canteen")
              .when(F.col("organ_no").isNull(), "no_school").otherwise("counted"))
    judged = facts.join(canteens, "catering_id", "left").select("domain", "biz_date", reason.alias("reason"), "flag", "id")
    return judged.distinct().groupBy("domain", "biz_date", "reason").agg(F.count("id").alias("facts"))
