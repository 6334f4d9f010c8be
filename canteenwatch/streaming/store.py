"""Fact store shared by the streaming jobs.

Cleaned fact versions are stored per topic in day-first folders,
``<topic>/biz_date=<day>/batch=<id>``, written with dynamic partition
overwrite: a retried batch replaces exactly its own folders, so replays and
restarts never double a fact, and a recomputation reads only the folders of
the days it needs instead of listing every batch ever written.  Readers
deduplicate versions exactly as the batch clean queries do.  A fact whose
record arrived too long after its business day closed is dropped as late.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canteenwatch.functions.time import day_end
from canteenwatch.sinks.tables import list_children


# Hash buckets of the index from ids to days
ID_BUCKETS = 8

# Schemas of the tables written by this process, so that reading them back
# needs no footer-reading job to infer the schema again.
_WRITTEN_SCHEMAS: dict[str, T.StructType] = {}


def write_day_batches(df: DataFrame, path: str, batch_id: int, extra_partitions=()) -> None:
    """Write ``df`` under ``path/biz_date=<d>/[extra=.../]batch=<id>``, replacing only those folders."""
    df.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    cols = ["biz_date", *extra_partitions, "batch"]
    out = df.withColumn("batch", F.lit(batch_id))
    out.hint("rebalance", "biz_date").write.mode("overwrite").partitionBy(*cols).parquet(path)
    data = [f for f in out.schema.fields if f.name not in cols]
    parts = [f for c in cols for f in out.schema.fields if f.name == c]
    _WRITTEN_SCHEMAS[path] = T.StructType(data + parts)


def read_days(spark: SparkSession, path: str, days: list[date] | None) -> DataFrame | None:
    """Rows stored under ``path`` for ``days`` (all days when None), listing only those folders."""
    present = [n for n in list_children(spark, path) if n.startswith("biz_date=")]
    if not present:
        return None
    reader = spark.read.option("basePath", path)
    if path in _WRITTEN_SCHEMAS:
        reader = reader.schema(_WRITTEN_SCHEMAS[path])
    if days is None:
        return reader.parquet(path)
    wanted = {f"biz_date={d.isoformat()}" for d in days}
    folders = [f"{path}/{n}" for n in present if n in wanted]
    if not folders:
        return None
    return reader.parquet(*folders)


class FactStore:
    """Stored facts by topic, day and batch.

    A fact whose id comes again on another day moves there, if the days are at
    most ``move_days`` apart; further apart, it counts on both.
    """

    def __init__(self, spark: SparkSession, root: str, move_days: int = 35):
        self.spark, self.root, self.move_days = spark, root.rstrip("/"), move_days

    def _topic_dir(self, topic: str) -> str:
        return f"{self.root}/facts/{topic}"

    def append(self, topic: str, batch_id: int, versions: DataFrame, lateness_hours: float) -> list[date]:
        """Store a batch's versions (``event_ts`` and ``biz_date`` required); return the days touched.

        A version whose record reached the broker (``timestamp``, or the
        event time when the topic is timed by the broker) more than
        ``lateness_hours`` after its business day closed is dropped as late.
        The rule looks only at the record itself, so the stored facts do not
        depend on how records were cut into batches.
        """
        arrived = F.col("timestamp") if "timestamp" in versions.columns else F.col("event_ts")
        lateness = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(lateness_hours) * 3600.0))
        # Persisted for the two uses below; it keeps its lineage, so a lost
        # executor's blocks are recomputed from the batch's source files.
        kept = versions.where(arrived <= day_end(F.col("biz_date")) + lateness).persist()
        try:
            days = [r["biz_date"] for r in kept.select("biz_date").distinct().collect()]
            if days:
                write_day_batches(kept, self._topic_dir(topic), batch_id)
        finally:
            kept.unpersist()
        return days

    def _index_ids(self, topic: str, batch_id: int, days: list[date]) -> DataFrame:
        """Note the days of this batch's ids; return the noted ids and days that may belong to the same ids.

        The index lies in one folder per week and hash bucket, so only the batch's own
        buckets are read, and no week further than ``move_days`` from the batch's days.
        """
        path = f"{self.root}/ids/{topic}"
        facts = read_days(self.spark, self._topic_dir(topic), days).where(F.col("batch") == batch_id)
        new = facts.select("id", "biz_date", F.trunc("biz_date", "week").alias("week"), F.pmod(
            F.xxhash64("id"), F.lit(ID_BUCKETS)).alias("bucket"), F.lit(batch_id).alias("batch")).distinct().persist()
        try:
            (new.hint("rebalance", "week", "bucket").write.mode("overwrite").partitionBy("week", "bucket", "batch")
             .parquet(path))
            buckets = {f"bucket={row['bucket']}" for row in new.select("bucket").distinct().collect()}
        finally:
            new.unpersist()
        folders = []
        for week in list_children(self.spark, path):
            if not week.startswith("week="):
                continue
            monday = date.fromisoformat(week.removeprefix("week="))
            if any(-self.move_days - 6 <= (monday - day).days <= self.move_days for day in days):
                folders += [f"{path}/{week}/{name}" for name in list_children(self.spark, f"{path}/{week}") if name in buckets]
        return self.spark.read.schema("id string, biz_date date").option("basePath", path).parquet(*folders)

    def note_moves(self, topic: str, batch_id: int, days: list[date]) -> list[date]:
        """Note the versions of this batch's ids that lie on several days; return those days."""
        noted = self._index_ids(topic, batch_id, days)
        ids = read_days(self.spark, self._topic_dir(topic), days).where(F.col("batch") == batch_id).select("id").distinct()
        spread = (noted.join(ids, "id", "left_semi").groupBy("id").agg(F.collect_set("biz_date").alias("days"))
                  .where(F.size("days") > 1).persist())
        try:
            moved_days = [row["day"] for row in spread.select(F.explode("days").alias("day")).distinct().collect()]
            if moved_days:
                stored = read_days(self.spark, self._topic_dir(topic), moved_days).drop("batch")
                write_day_batches(stored.join(spread, "id", "left_semi"), f"{self.root}/moved/{topic}", batch_id)
            return moved_days
        finally:
            spread.unpersist()

    def moved(self, topic: str) -> DataFrame | None:
        """All versions of the ids noted as lying on several days; a version may be there more than once."""
        df = read_days(self.spark, f"{self.root}/moved/{topic}", None)
        return None if df is None else df.drop("batch")

    def versions(self, topic: str, days: list[date] | None = None) -> DataFrame | None:
        """Stored versions of ``topic``, optionally only of ``days``."""
        df = read_days(self.spark, self._topic_dir(topic), days)
        return None if df is None else df.drop("batch")
