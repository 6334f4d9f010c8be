"""Dimensions built from daily snapshots.

Every function works on snapshots filtered to any set of dates and keeps
``dt`` as a key column, so one job can build the dimensions of many days at
once (as the dimension log does) and a single-day job is the same plan with
a one-date filter that Parquet pushes down to the scan.
Exact repeated snapshot rows (a reload) count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canteenwatch.config import CHECKED_JOB_CODES


def canteen_school(canteen: DataFrame, school: DataFrame) -> DataFrame:
    """Canteens whose school has a name: ``dt, id, school_id, name``."""
    canteens = canteen.select("dt", "id", "school_id").dropDuplicates(["dt", "id"])
    named = (school.where(F.col("name").isNotNull())
             .select("dt", F.col("id").alias("school_id"), "name")
             .dropDuplicates(["dt", "school_id"]))
    return canteens.join(named, ["dt", "school_id"]).select("dt", "id", "school_id", "name")


def largest_district(canteen: DataFrame) -> DataFrame:
    """Per ``dt``, the non-null ``superior_id`` held by the most canteens (ties: smallest text)."""
    sizes = (canteen.where(F.col("superior_id").isNotNull())
             .groupBy("dt", "superior_id").agg(F.countDistinct("id").alias("n")))
    best = sizes.groupBy("dt").agg(F.min(F.struct((-F.col("n")).alias("neg_n"), "superior_id")).alias("b"))
    return best.select("dt", F.col("b.superior_id").alias("district"))


def checked_staff(staff: DataFrame, canteen: DataFrame, district: str | None = None) -> DataFrame:
    """Staff who must take the daily check: ``dt, id, catering_id``.

    Active staff (status '1', not deleted) in the checked job codes, at
    active canteens of the district.  ``district`` defaults, per date, to the
    largest district.
    """
    # Copies of a canteen row are exact, and everything below is a semi join or a
    # distinct count, so the canteen snapshot needs no deduplication here.
    canteens = canteen.select("dt", "id", "superior_id", "status", "del_flag")
    if district is None:
        districts = largest_district(canteens)
    else:
        districts = canteens.select("dt").distinct().withColumn("district", F.lit(district))
    active = (canteens.where((F.col("status") == "1") & (F.col("del_flag") == "0"))
              .join(districts.withColumnRenamed("district", "superior_id"), ["dt", "superior_id"])
              .select("dt", F.col("id").alias("catering_id")))
    people = (staff.where(F.col("job").isin(list(CHECKED_JOB_CODES)) & (F.col("status") == "1")
                          & (F.col("del_flag") == "0"))
              .select("dt", "id", "catering_id"))
    return people.join(active, ["dt", "catering_id"], "left_semi").dropDuplicates(["dt", "id"])


def headcount(staff: DataFrame, canteen: DataFrame, district: str | None = None) -> DataFrame:
    """Staff to check per canteen: ``dt, catering_id, staff_num``."""
    return (checked_staff(staff, canteen, district)
            .groupBy("dt", "catering_id").agg(F.countDistinct("id").alias("staff_num")))


def canteen_org(restaurant_info: DataFrame) -> DataFrame:
    """Canteen to school id and name: ``dt, restaurant_id, organ_no, organ_name`` (null school kept)."""
    return (restaurant_info.select("dt", "restaurant_id", "organ_no", "organ_name")
            .dropDuplicates(["dt", "restaurant_id"]))


def staff_org(staff: DataFrame, restaurant_info: DataFrame) -> DataFrame:
    """Staff to the school of their canteen: ``dt, id, organ_no, organ_name``.

    No job, status or deletion filter: samples are attributed to whoever took them.
    """
    people = staff.select("dt", "id", "catering_id").dropDuplicates(["dt", "id"])
    mapped = (canteen_org(restaurant_info).where(F.col("organ_no").isNotNull())
              .withColumnRenamed("restaurant_id", "catering_id"))
    return people.join(mapped, ["dt", "catering_id"]).select("dt", "id", "organ_no", "organ_name")


def school_headcount(headcount_df: DataFrame, org: DataFrame) -> DataFrame:
    """Headcount carried up to schools: ``dt, organ_no, staff_num``."""
    mapped = (org.where(F.col("organ_no").isNotNull())
              .select("dt", F.col("restaurant_id").alias("catering_id"), "organ_no"))
    return (headcount_df.join(mapped, ["dt", "catering_id"])
            .groupBy("dt", "organ_no")
            .agg(F.sum("staff_num").alias("staff_num")))
