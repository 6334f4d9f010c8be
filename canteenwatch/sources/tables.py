"""Access to the Parquet tables a deployment stores under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canteenwatch.session import configure

TOPICS = (
    "normal_check_cdc",
    "abnormal_check_cdc",
    "sample_cdc",
    "sample_label_cdc",
    "delivery_cdc",
    "delivery_line_cdc",
)

SNAPSHOTS = (
    "school_snapshot",
    "canteen_snapshot",
    "staff_snapshot",
    "restaurant_info_snapshot",
)


class Tables:
    """Loads ``<base_dir>/<name>.parquet`` (a file or a folder of files).

    Raw topics keep the broker's row shape (key, value, partition, offset,
    timestamp); snapshots carry one full copy per ``dt``.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = configure(spark)
        self.base_dir = base_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def topic(self, name: str) -> DataFrame:
        if name not in TOPICS:
            raise ValueError(f"unknown topic {name}")
        return self.read(name)

    def snapshot(self, name: str, dts) -> DataFrame:
        """Rows of the given snapshot dates (a pushed-down filter on ``dt``)."""
        from pyspark.sql import functions as F
        if isinstance(dts, str):
            dts = [dts]
        return self.read(name).where(F.col("dt").isin(list(dts)))

    def enquiry_items(self) -> DataFrame:
        return self.read("enquiry_item")
