"""Intermediate tables of this package's jobs, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canteenwatch.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    What reads the result depends on files that every machine sees, not on
    earlier stages, so a lost executor costs only the tasks it was running.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the corpus tables below ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
