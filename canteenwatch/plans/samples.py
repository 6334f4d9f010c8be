"""Retained food samples: cleaning and the 48-hour retention KPIs.

A collected sample version is an update with status '2' that is not soft
deleted.  Counts mean "ever seen that day": a sample whose servings were
corrected from 2 to 4 adds 6, since every distinct (id, servings, person)
triple of the day counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canteenwatch.config import RETENTION_HOURS
from canteenwatch.functions.numbers import pct, whole_number
from canteenwatch.functions.time import business_date, day_end, day_start, hours_between, iso_instant, \
    usable_millis, wall_millis_to_instant
from canteenwatch.operators.board import collect_board
from canteenwatch.operators.latest import latest_by_key
from canteenwatch.sources.cdc import is_upsert, parse_changes

SAMPLE_FACT_COLUMNS = ["id", "person_id", "servings", "start_date", "end_date", "create_date", "modify_date",
                       "biz_date"]


def is_collected_sample() -> Column:
    """Whether a parsed change updates a sample to collected (status '2', not deleted)."""
    return is_upsert(["u"]) & (F.col("after.del_flag") == "0") & (F.col("after.status") == "2")


def sample_servings() -> Column:
    return whole_number(F.col("after.servings"), "int")


def sample_versions(records: DataFrame) -> DataFrame:
    """Collected sample records with typed fields."""
    return parse_changes(records, "sample_cdc").where(is_collected_sample()).select(
        "partition", "offset", "timestamp", "value",
        F.col("after.id").alias("id"), F.col("after.person_id").alias("person_id"),
        F.col("after.catering_id").alias("catering_id"), sample_servings().alias("servings"),
        iso_instant(F.col("after.start_date")).alias("start_date"),
        iso_instant(F.col("after.end_date")).alias("end_date"),
        iso_instant(F.col("after.create_date")).alias("create_date"),
        iso_instant(F.col("after.modify_date")).alias("modify_date"))


def sample_facts(records: DataFrame) -> DataFrame:
    """Distinct collected sample versions with parsed times; business day of ``modify_date``."""
    usable = sample_versions(records).where(F.col("servings").isNotNull() & F.col("modify_date").isNotNull())
    return (usable.withColumn("biz_date", business_date(F.col("modify_date")))
            .select(*SAMPLE_FACT_COLUMNS).distinct())


def is_compliant() -> Column:
    """Whether a sample was kept for the required time."""
    return F.col("end_date") >= F.col("start_date") + F.make_dt_interval(hours=F.lit(RETENTION_HOURS))


def _scoped(facts: DataFrame, staff_org: DataFrame) -> DataFrame:
    return facts.join(staff_org.select(F.col("id").alias("person_id"), "organ_no"), "person_id")


def _sample_counts(scoped: DataFrame, keys) -> DataFrame:
    """Per keys: ``sampleNum`` over distinct (id, servings, person) triples, ``getCnt``, ``compliant``.

    Three chained aggregations, each partial on the map side: triples, then
    samples, then the keys.
    """
    keys = list(keys)
    triples = (scoped.groupBy(*keys, "id", "servings", "person_id")
               .agg(F.max(F.coalesce(is_compliant(), F.lit(False))).alias("ok")))
    per_sample = triples.groupBy(*keys, "id").agg(F.sum("servings").alias("servings"), F.max("ok").alias("ok"))
    return per_sample.groupBy(*keys).agg(
        F.sum("servings").cast("bigint").alias("sampleNum"),
        F.count(F.col("id")).alias("getCnt"),
        F.count_if(F.col("ok") & F.col("id").isNotNull()).alias("compliant"))


def sample_summary(facts: DataFrame, staff_org: DataFrame) -> DataFrame:
    """District sample headline per day: ``biz_date, sampleNum, getCnt, standardRate``."""
    return summary_rates(_sample_counts(_scoped(facts, staff_org), ["biz_date"]), ["biz_date"])


def summary_rates(counts: DataFrame, keys) -> DataFrame:
    """The headline of each of ``keys`` from its ``sampleNum``, ``getCnt`` and ``compliant``."""
    out = counts.select(*keys, "sampleNum", F.col("getCnt").cast("bigint"),
                        pct(F.col("compliant"), F.col("getCnt")).alias("standardRate"))
    return out.where(~F.coalesce(F.col("standardRate") > 100, F.lit(False)))


def school_name_map(staff_org: DataFrame) -> DataFrame:
    return staff_org.groupBy("organ_no").agg(F.max("organ_name").alias("schName"))


def sample_by_school_all(facts: DataFrame, staff_org: DataFrame) -> DataFrame:
    """Per-school rows before withholding: ``biz_date, schId, schName, sampleNum, getCnt, standardRate``."""
    return school_rates(_sample_counts(_scoped(facts, staff_org), ["biz_date", "organ_no"]), staff_org, ["biz_date"])


def school_rates(counts: DataFrame, staff_org: DataFrame, keys) -> DataFrame:
    """School rows before withholding from the counts of each ``organ_no`` and ``keys``."""
    out = counts.join(school_name_map(staff_org), "organ_no", "left")
    return out.select(
        *keys, F.col("organ_no").alias("schId"), "schName",
        F.coalesce(F.col("sampleNum"), F.lit(0)).cast("bigint").alias("sampleNum"),
        F.col("getCnt").cast("bigint"),
        F.when(F.col("compliant") > 0, pct(F.col("compliant"), F.col("getCnt"))).alias("standardRate"))


def sample_by_school(facts: DataFrame, staff_org: DataFrame) -> DataFrame:
    """Published per-school rows: a null or above-100 rate is withheld."""
    return published_school_rows(sample_by_school_all(facts, staff_org))


def published_school_rows(rows: DataFrame) -> DataFrame:
    """Withhold rows whose rate is null or above 100."""
    return rows.where(F.col("standardRate").isNotNull() & (F.col("standardRate") <= 100))


BOARD_FIELDS = ["schId", "schName", "sampleNum", "getCnt", "standardRate"]


def sample_board(school_rows: DataFrame) -> DataFrame:
    """One JSON array per day of the published school rows, ascending by school id."""
    return collect_board(school_rows, "biz_date", "schId", {f: F.col(f) for f in BOARD_FIELDS})


def sample_summary_window(summary: DataFrame) -> DataFrame:
    """The summary with the instants bounding its business-day window."""
    return summary.select("biz_date", day_start(F.col("biz_date")).alias("window_start"),
                          day_end(F.col("biz_date")).alias("window_end"),
                          "sampleNum", "getCnt", "standardRate")


def latest_sample_versions(facts: DataFrame) -> DataFrame:
    """Per sample id the fact with the greatest modify_date, then servings, then end_date."""
    order = ["modify_date", "servings", "end_date", "start_date", "create_date", "person_id"]
    return latest_by_key(facts, ["id"], order, [c for c in SAMPLE_FACT_COLUMNS if c != "id"])


def sample_summary_latest_state(facts: DataFrame, staff_org: DataFrame) -> DataFrame:
    """District sample headline counting only each sample's latest collected version."""
    return sample_summary(latest_sample_versions(facts), staff_org)


def sample_retention_detail(facts: DataFrame) -> DataFrame:
    """Per sample: first business day, longest retention in hours, compliance."""
    return facts.groupBy("id").agg(
        F.min("biz_date").alias("first_biz_date"),
        F.max(hours_between(F.col("start_date"), F.col("end_date"))).alias("max_hours_kept"),
        F.coalesce(F.max(is_compliant()), F.lit(False)).alias("compliant"))


# ------------------------------------------------------------ sample labels

def is_verified_label() -> Column:
    """Whether a parsed change writes a verified (status '2') label with all its ids."""
    return (is_upsert(["c", "u"]) & F.col("after.catering_id").isNotNull() & F.col("after.sample_id").isNotNull()
            & F.col("after.food_id").isNotNull() & (F.col("after.status") == "2"))


def label_millis() -> Column:
    return usable_millis(whole_number(F.col("after.create_date")))


def sample_label_versions(records: DataFrame) -> DataFrame:
    """Kept label records, plus ``create_ms``."""
    return parse_changes(records, "sample_label_cdc").where(is_verified_label()).select(
        "partition", "offset", "timestamp", "value", "after.*", label_millis().alias("create_ms"))


def sample_label_facts(records: DataFrame) -> DataFrame:
    """One verified label per id with its true time and business day."""
    usable = sample_label_versions(records).where(F.col("create_ms").isNotNull())
    latest = latest_by_key(usable, ["id"], ["timestamp", "partition", "offset"],
                           ["catering_id", "sample_id", "food_id", "create_ms"])
    event_ts = wall_millis_to_instant(F.col("create_ms"))
    return latest.select("id", "catering_id", "sample_id", "food_id", event_ts.alias("event_ts"),
                         business_date(event_ts).alias("biz_date"))


def distinct_dishes(label_facts: DataFrame, org: DataFrame) -> DataFrame:
    """Distinct dishes with a verified label per day, at canteens known to the dimension."""
    known = org.select(F.col("restaurant_id").alias("catering_id"))
    return (label_facts.join(known, "catering_id", "left_semi")
            .groupBy("biz_date").agg(F.countDistinct("food_id").alias("dishes")))
