"""Dimensions as they were: the validity history of their rows, and facts judged by a past snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canteenwatch.functions.text import csv_line
from canteenwatch.functions.time import business_date
from canteenwatch.plans import dimensions, samples
from canteenwatch.plans.dimension_log import DIMENSIONS


def dimension_rows(dims: dict[str, DataFrame]) -> DataFrame:
    """``dt, dim, key, value``: every row of every dimension, its values as one CSV line."""
    parts = [dims[name].select("dt", F.lit(name).alias("dim"), F.col(key).alias("key"),
                               csv_line([F.col(v) for v in values], quote_empty=False).alias("value"))
             for name, (key, values) in DIMENSIONS.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def validity_history(rows: DataFrame, dates: list[str]) -> DataFrame:
    """``dim, key, valid_from, valid_to, value``: one row per unbroken run of snapshots with the same value.

    ``dates`` lists the dates of all snapshots in ascending order, one per day. A run
    that reaches the last snapshot has a null ``valid_to``; otherwise it is the date of
    the next snapshot. A key has one row per snapshot, so no group outgrows ``dates``.
    """
    numbered = rows.sparkSession.createDataFrame(
        list(zip(dates, range(len(dates)), [*dates[1:], None])), "dt string, number int, following string")
    by_key = Window.partitionBy("dim", "key").orderBy("number")
    goes_on = F.lag("value").over(by_key).eqNullSafe(F.col("value")) & (F.lag("number").over(by_key) == F.col("number") - 1)
    marked = rows.join(numbered, "dt").withColumn("starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
    runs = marked.withColumn("run", F.sum("starts").over(by_key))
    return runs.groupBy("dim", "key", "run").agg(
        F.min("dt").alias("valid_from"), F.max_by("following", "number").alias("valid_to"),
        F.first("value").alias("value")).select("dim", "key", "valid_from", "valid_to", "value")


def extended_history(history: DataFrame, rows: DataFrame, dt: str) -> DataFrame:
    """``history`` after one more snapshot ``dt``, whose dimension rows are ``rows``.

    Gives the table that a full rebuild gives, from the new snapshot alone.
    """
    closed = history.where("valid_to is not null")
    still = history.where("valid_to is null").select("dim", "key", "valid_from", F.struct("value").alias("old"))
    both = still.join(rows.select("dim", "key", F.struct("value").alias("new")), ["dim", "key"], "full")
    same = F.coalesce(F.col("old") == F.col("new"), F.lit(False))
    ended = both.where(F.col("old").isNotNull()).select(
        "dim", "key", "valid_from", F.when(~same, F.lit(dt)).alias("valid_to"), F.col("old.value").alias("value"))
    begun = both.where(F.col("new").isNotNull() & ~same).select(
        "dim", "key", F.lit(dt).alias("valid_from"), F.lit(None).cast("string").alias("valid_to"),
        F.col("new.value").alias("value"))
    return closed.unionByName(ended).unionByName(begun)


def sample_schools(sample_records: DataFrame, staff: DataFrame, info_then: DataFrame, info_now: DataFrame) -> DataFrame:
    """Canteen and school of each collected sample then and now.

    Then: the record's own canteen, and its school in the snapshot of the day before the
    collection. Now: the canteen of the person who took it, and that canteen's school.
    ``moved`` tells whether the schools differ; unknown ones are null, and equal to each other.
    """
    usable = samples.sample_versions(sample_records).where("servings is not null and modify_date is not null")
    facts = usable.select("id", "person_id", business_date(F.col("modify_date")).alias("biz_date"),
                          F.col("catering_id").alias("canteen_then")).distinct()
    then = dimensions.canteen_org(info_then).select(
        F.to_date("dt", "yyyyMMdd").alias("day"), F.col("restaurant_id").alias("canteen_then"),
        F.col("organ_no").alias("school_then"))
    people = staff.select(F.col("id").alias("person_id"), F.col("catering_id").alias("canteen_now")).dropDuplicates(["person_id"])
    now = dimensions.canteen_org(info_now).select(
        F.col("restaurant_id").alias("canteen_now"), F.col("organ_no").alias("school_now"))
    out = (facts.withColumn("day", F.date_sub("biz_date", 1)).join(then, ["day", "canteen_then"], "left")
           .join(people.join(now, "canteen_now", "left"), "person_id", "left"))
    return out.select("id", "person_id", "biz_date", "canteen_then", "school_then", "canteen_now", "school_now",
                      (~F.col("school_then").eqNullSafe(F.col("school_now"))).alias("moved"))
