"""The daily dimension job and its keyed log.

For a run date ``as_of`` the four dimensions are built from the snapshot of
the day before and compared with those of two days before.  Every key of
either day is published with its current row as one CSV line, and a key
that vanished gets a null value so that readers delete it.

Because the dimension functions keep ``dt`` as a key, the log of any range
of run dates is built in one job: each dimension row of day ``d`` yields a
current entry for run date ``d + 1`` and a previous entry for ``d + 2``.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canteenwatch.functions.text import csv_line
from canteenwatch.operators.latest import latest_by_key
from canteenwatch.plans import dimensions

# Published name, key column and value columns of each dimension.
DIMENSIONS = {
    "canteen_school": ("id", ["school_id", "name"]),
    "headcount": ("catering_id", ["staff_num"]),
    "canteen_org": ("restaurant_id", ["organ_no", "organ_name"]),
    "staff_org": ("id", ["organ_no", "organ_name"]),
}


def snapshot_dates(first_as_of: date, last_as_of: date) -> list[str]:
    """Snapshot dates read for run dates ``first_as_of`` to ``last_as_of``."""
    start, end = first_as_of - timedelta(days=2), last_as_of - timedelta(days=1)
    return [(start + timedelta(days=i)).strftime("%Y%m%d") for i in range((end - start).days + 1)]


def dimension_tables(school: DataFrame, canteen: DataFrame, staff: DataFrame, restaurant_info: DataFrame,
                     district: str | None = None) -> dict[str, DataFrame]:
    """The four dimensions for every ``dt`` present in the snapshots."""
    return {
        "canteen_school": dimensions.canteen_school(canteen, school),
        "headcount": dimensions.headcount(staff, canteen, district),
        "canteen_org": dimensions.canteen_org(restaurant_info),
        "staff_org": dimensions.staff_org(staff, restaurant_info),
    }


def dimension_log(dims: dict[str, DataFrame], first_as_of: date, last_as_of: date) -> DataFrame:
    """``as_of, dim, key, value`` for every run date in the range."""
    parts = []
    for name, (key, values) in DIMENSIONS.items():
        df = dims[name]
        day = F.to_date(F.col("dt"), "yyyyMMdd")
        rows = df.select(day.alias("_day"), F.col(key).alias("key"), csv_line([F.col(v) for v in values],
                                                                               quote_empty=False).alias("_v"))
        current = rows.select(F.date_add("_day", 1).alias("as_of"), "key", F.col("_v").alias("value"),
                              F.lit(True).alias("_cur"))
        previous = rows.select(F.date_add("_day", 2).alias("as_of"), "key", F.lit(None).cast("string").alias("value"),
                               F.lit(False).alias("_cur"))
        entries = current.unionByName(previous).where(F.col("as_of").between(F.lit(first_as_of), F.lit(last_as_of)))
        log = entries.groupBy("as_of", "key").agg(F.max(F.when(F.col("_cur"), F.struct(F.col("value")))).alias("_c"))
        parts.append(log.select("as_of", F.lit(name).alias("dim"), "key", F.col("_c.value").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fold_log(log: DataFrame) -> DataFrame:
    """Current state of a keyed log: the last value per (dim, key); null values delete."""
    latest = latest_by_key(log, ["dim", "key"], ["as_of"], ["value"])
    return latest.where(F.col("value").isNotNull()).select("dim", "key", "value")
