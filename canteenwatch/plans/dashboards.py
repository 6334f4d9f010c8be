"""Views that combine the three domains, and the published JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canteenwatch.functions.text import json_payload

SUMMARY_FIELDS = {
    "check": ["staffNum", "checkNum", "execRate", "passRate"],
    "sample": ["sampleNum", "getCnt", "standardRate"],
    "delivery": ["executeRate", "qualifiedRate", "notStandardRate"],
}


def district_daily(check: DataFrame, sample: DataFrame, delivery: DataFrame) -> DataFrame:
    """One row per day with any published summary; a missing domain gives nulls."""
    out = (check.select("biz_date", *SUMMARY_FIELDS["check"])
           .join(sample.select("biz_date", *SUMMARY_FIELDS["sample"]), "biz_date", "full")
           .join(delivery.select("biz_date", *SUMMARY_FIELDS["delivery"]), "biz_date", "full"))
    return out.select("biz_date", *[f for fs in SUMMARY_FIELDS.values() for f in fs])


def school_daily(check_rows: DataFrame, sample_rows: DataFrame, delivery_rows: DataFrame,
                 names: DataFrame) -> DataFrame:
    """One row per school and day published in any domain, with each domain's figures."""
    c = check_rows.select("biz_date", F.col("id").alias("school_id"), "checkNum", "execRate", "passRate")
    s = sample_rows.select("biz_date", F.col("schId").alias("school_id"), "getCnt", "standardRate")
    d = delivery_rows.select("biz_date", F.col("schId").alias("school_id"), "executeRate", "qualifiedRate",
                             "notStandardRate")
    keys = ["biz_date", "school_id"]
    out = c.join(s, keys, "full").join(d, keys, "full")
    named = out.join(names.select(F.col("organ_no").alias("school_id"), F.col("organ_name").alias("school_name")),
                     "school_id", "left")
    return named.select("biz_date", "school_id", "school_name", "checkNum", "execRate", "passRate", "getCnt",
                        "standardRate", "executeRate", "qualifiedRate", "notStandardRate")


def summary_messages(check: DataFrame, sample: DataFrame, delivery: DataFrame) -> DataFrame:
    """``domain, biz_date, payload``: the JSON message of each published summary row."""
    parts = []
    for domain, df in (("check", check), ("sample", sample), ("delivery", delivery)):
        payload = json_payload({f: F.col(f) for f in SUMMARY_FIELDS[domain]})
        parts.append(df.select(F.lit(domain).alias("domain"), "biz_date", payload.alias("payload")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def backfill_counts(summaries: dict[str, DataFrame], school_rows: dict[str, DataFrame]) -> DataFrame:
    """Per domain and day: published school rows and whether a summary row exists."""
    parts = []
    for domain in ("check", "sample", "delivery"):
        schools = school_rows[domain].groupBy("biz_date").agg(F.count(F.lit(1)).alias("schools"))
        summary = summaries[domain].select("biz_date", F.lit(True).alias("summary"))
        both = schools.join(summary, "biz_date", "full")
        parts.append(both.select(F.lit(domain).alias("domain"), "biz_date",
                                 F.coalesce("schools", F.lit(0)).cast("bigint").alias("schools"),
                                 F.coalesce("summary", F.lit(False)).alias("summary")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
