"""Streaming ingest of all six raw topics into the fact store, with rejects.

Each topic runs as its own streaming query (so a slow or late topic never
holds back another).  Every micro-batch stores the topic's cleaned fact
versions by business day and writes its rejected records, both under the
batch id so that a retried batch replaces its own output.  The stored facts
of a topic are its clean query applied to the stored versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteenwatch.functions.time import business_date, wall_millis_to_instant
from canteenwatch.operators.latest import latest_by_key
from canteenwatch.plans import checks, deliveries, quality, samples
from canteenwatch.sources.cdc import RECORD_COLUMNS
from canteenwatch.streaming.kpi_stream import sample_stream_versions, run_streams
from canteenwatch.streaming.store import FactStore


def _timed_by(ms_col: str):
    def add(df: DataFrame) -> DataFrame:
        ts = wall_millis_to_instant(F.col(ms_col))
        return df.withColumn("event_ts", ts).withColumn("biz_date", business_date(ts))
    return add


# topic -> cleaned versions of a batch of records
VERSIONS = {
    "normal_check_cdc": lambda r: _timed_by("sign_ms")(
        checks.normal_check_versions(r).where(F.col("sign_ms").isNotNull()).drop("value")),
    "abnormal_check_cdc": lambda r: _timed_by("sign_ms")(
        checks.abnormal_check_versions(r).where(F.col("sign_ms").isNotNull()).drop("value")),
    "sample_cdc": sample_stream_versions,
    "sample_label_cdc": lambda r: _timed_by("create_ms")(
        samples.sample_label_versions(r).where(F.col("create_ms").isNotNull()).drop("value")),
    "delivery_cdc": deliveries.delivery_etl,
    "delivery_line_cdc": deliveries.delivery_line_clean,
}

# Topics whose facts are one row per id (latest record wins).
PER_ID = ("normal_check_cdc", "abnormal_check_cdc", "sample_label_cdc")

# Topics whose facts are distinct rows over these columns (record time included for deliveries).
_STAMPED = ["event_ts", "biz_date", "event_time_local"]
DISTINCT_COLUMNS = {
    "sample_cdc": samples.SAMPLE_FACT_COLUMNS,
    "delivery_cdc": deliveries.HEADER_COLUMNS + _STAMPED,
    "delivery_line_cdc": deliveries.LINE_COLUMNS + _STAMPED,
}


def stored_facts(store: FactStore, topic: str) -> DataFrame | None:
    """The facts of ``topic`` in the store: ``id`` and ``biz_date`` of each clean row."""
    v = store.versions(topic)
    if v is None:
        return None
    if topic in PER_ID:
        return latest_by_key(v, ["id"], checks.RECORD_ORDER, ["biz_date"])
    return v.select(*DISTINCT_COLUMNS[topic]).distinct()


class Ingest:
    def __init__(self, spark: SparkSession, work_dir: str, lateness_hours: float = 30.0):
        self.spark, self.root = spark, work_dir.rstrip("/")
        self.store = FactStore(spark, self.root)
        self.lateness_hours = lateness_hours

    def process(self, topic: str, batch: DataFrame, batch_id: int) -> None:
        records = batch.select(*RECORD_COLUMNS)
        self.store.append(topic, batch_id, VERSIONS[topic](records), self.lateness_hours)
        (quality.rejects(topic, records).write.mode("overwrite")
         .parquet(f"{self.root}/rejects/t={topic}/b={batch_id}"))

    def fact_counts(self) -> DataFrame:
        """``topic, biz_date, facts`` over the whole store."""
        parts = []
        for topic in VERSIONS:
            facts = stored_facts(self.store, topic)
            if facts is not None:
                parts.append(facts.groupBy("biz_date").agg(F.count(F.lit(1)).alias("facts"))
                             .select(F.lit(topic).alias("topic"), "biz_date", "facts"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def run_ingest(spark: SparkSession, sources: dict[str, str], work_dir: str, lateness_hours: float = 30.0,
               trigger_interval: str | None = None, max_files_per_trigger: int | None = None) -> Ingest:
    job = Ingest(spark, work_dir, lateness_hours)
    run_streams(spark, list(VERSIONS), sources, job.process, f"{work_dir.rstrip('/')}/checkpoints",
                trigger_interval, max_files_per_trigger)
    return job
