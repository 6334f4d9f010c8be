"""Parquet sinks.

Fact and result tables are partitioned by ``biz_date`` and written with
dynamic partition overwrite, so a rerun replaces exactly the days it
recomputed and leaves the other days untouched.  Keyed state tables are kept
as numbered versions, so a merge never overwrites the version it reads.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canteenwatch.operators.latest import latest_by_key

# Records in a file of a replayed topic, at least; a task reads whole files, so larger ones leave cores idle
ROWS_PER_FILE = 20_000


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def overwrite_days(df: DataFrame, path: str, partition_cols=("biz_date",)) -> DataFrame:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    Returns the whole table as stored, which may be empty.

    The rebalance hint lets adaptive execution cluster rows by partition
    value, splitting a large day over several tasks and merging small ones,
    so each day gets a few files of the advisory size instead of one file
    per task and day.
    """
    df.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    (df.hint("rebalance", *partition_cols)
     .write.mode("overwrite").partitionBy(*partition_cols).parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_days(df: DataFrame, path: str, span: tuple[date, date] | None = None) -> tuple[DataFrame, tuple[date, date] | None]:
    """Write ``df`` by ``biz_date`` in place of all stored days of ``span``, days that now have no rows included.

    ``span`` (first and last day) defaults to that of ``df``; days beyond it
    are kept. Returns the whole table as stored, and the span, None if there was no row to tell it.
    """
    spark = df.sparkSession

    def day_files() -> dict[date, set[str]]:
        names = [name for name in list_children(spark, path) if name.startswith("biz_date=") and "__HIVE" not in name]
        return {date.fromisoformat(name.split("=")[1]): set(list_children(spark, f"{path}/{name}")) for name in names}

    before = day_files()
    table = overwrite_days(df, path)
    # Every write names its files anew, so a day with the same files got no rows.
    written = [day for day, files in day_files().items() if files != before.get(day)]
    if span is None and written:
        span = min(written), max(written)
    lost = [day for day in before if span and span[0] <= day <= span[1] and day not in written]
    nothing = spark.createDataFrame([], T.StructType([field for field in df.schema.fields if field.name != "biz_date"]))
    for day in lost:
        nothing.write.mode("overwrite").parquet(f"{path}/biz_date={day}")
    return (spark.read.schema(df.schema).parquet(path) if lost else table), span


def append_messages(df: DataFrame, path: str, batch_id: int | None = None) -> None:
    """Append ``key, value`` messages to a topic folder.

    With a ``batch_id`` the messages land in that batch's own folder, which a
    retried batch overwrites instead of appending twice.
    """
    if batch_id is None:
        df.write.mode("append").parquet(path)
    else:
        df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def write_slices(records: DataFrame, path: str, slices: int) -> int:
    """Write a topic's records in ``slices`` steps of arrival time, each in files newer than those before.

    All steps get the same number of files, which is returned: a file stream that takes
    so many at a time reads the records as they once arrived, a whole step in each batch.
    """
    cuts = records.agg(F.percentile_approx("timestamp", [i / slices for i in range(1, slices)])).first()[0] or []
    later = F.lit(0)
    for cut in cuts:
        later = later + (F.col("timestamp") > F.lit(cut)).cast("int")
    sizes = {row["step"]: row["count"] for row in records.groupBy(later.alias("step")).count().collect()} or {0: 0}
    files = max(1, min(sizes.values()) // ROWS_PER_FILE)
    for step in sorted(sizes):
        records.where(later == step).repartition(files).write.mode("append").parquet(path)
    return files


class KeyedTable:
    """A table with one row per key, merged from change batches.

    Each merge writes version ``n + 1`` from version ``n`` and the batch. Deleted
    keys stay in the files, with the order value of their delete, and are hidden
    on reading: merging an earlier batch again does not bring them back.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, order: str):
        self.spark, self.path, self.key, self.order = spark, path.rstrip("/"), key, order

    def versions(self) -> list[int]:
        return sorted(int(n.split("=", 1)[1]) for n in list_children(self.spark, self.path) if n.startswith("v="))

    def _read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/v={version}")

    def current(self) -> DataFrame | None:
        v = self.versions()
        return self._read(v[-1]).where("_upsert").drop("_upsert") if v else None

    def merge(self, changes: DataFrame) -> DataFrame:
        """Apply ``changes`` (one or more rows per key; those with a false ``_upsert`` delete)."""
        v = self.versions()
        combined = self._read(v[-1]).select(*changes.columns).unionByName(changes) if v else changes
        payload = [c for c in changes.columns if c != self.key]
        latest = latest_by_key(combined, [self.key], [self.order], payload)
        latest.select(*changes.columns).write.mode("overwrite").parquet(
            f"{self.path}/v={(v[-1] if v else 0) + 1}")
        return self.current()
