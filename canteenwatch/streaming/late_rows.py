"""Streaming account of the records that arrive after their business day has closed.

The KPI streams drop such records.  This job reads the same topics, judges each
usable record by itself and keeps the verdict with the batch that read it, so
that streamed results can be reconciled with a batch run over all records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteenwatch.functions.time import business_date, day_end, hours_between, wall_millis_to_instant
from canteenwatch.plans import checks, samples
from canteenwatch.sinks.tables import exists
from canteenwatch.sources.cdc import RECORD_COLUMNS
from canteenwatch.streaming.kpi_stream import run_streams


def _usable_checks(versions):
    def usable(records: DataFrame) -> DataFrame:
        timed = versions(records).where(F.col("sign_ms").isNotNull())
        return timed.withColumn("event_ts", wall_millis_to_instant(F.col("sign_ms")))
    return usable


def _usable_samples(records: DataFrame) -> DataFrame:
    usable = samples.sample_versions(records).where(F.col("servings").isNotNull() & F.col("modify_date").isNotNull())
    return usable.withColumn("event_ts", F.col("modify_date"))


# topic -> usable records of a batch, with their event time
USABLE = {
    "normal_check_cdc": _usable_checks(checks.normal_check_versions),
    "abnormal_check_cdc": _usable_checks(checks.abnormal_check_versions),
    "sample_cdc": _usable_samples,
}

# ``late`` is null for a record that came in time.
_JUDGED = ("partition int, offset bigint, late struct<id: string, biz_date: date, event_ts: timestamp, "
           "arrived: timestamp, hours_after_close: double>, topic string, batch_id bigint")


class LateRows:
    """Judges the records of each micro-batch; a record counts for the first batch that read it."""

    def __init__(self, spark: SparkSession, work_dir: str, lateness_seconds: float = 3.0):
        self.spark, self.path = spark, f"{work_dir.rstrip('/')}/judged"
        self.lateness = F.make_dt_interval(secs=F.lit(float(lateness_seconds)))

    def process(self, topic: str, batch: DataFrame, batch_id: int) -> None:
        """Store the batch's verdicts in its own folder, which a retried batch replaces."""
        usable = USABLE[topic](batch.select(*RECORD_COLUMNS)).withColumn("biz_date", business_date(F.col("event_ts")))
        close, arrived = day_end(F.col("biz_date")), F.col("timestamp")
        late = F.when(arrived > close + self.lateness, F.struct(
            "id", "biz_date", "event_ts", arrived.alias("arrived"),
            hours_between(close, arrived).alias("hours_after_close")))
        (usable.select("partition", "offset", late.alias("late")).dropDuplicates(["partition", "offset"])
         .write.mode("overwrite").parquet(f"{self.path}/topic={topic}/batch_id={batch_id}"))

    def _judged(self) -> DataFrame:
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], _JUDGED)
        stored = self.spark.read.schema(_JUDGED).parquet(self.path)
        return stored.groupBy("topic", "partition", "offset").agg(
            F.min("batch_id").alias("batch_id"), F.min_by("late", "batch_id").alias("late"))

    def late_rows(self) -> DataFrame:
        """One row per late record."""
        return self._judged().where(F.col("late").isNotNull()).select(
            "topic", "partition", "offset", "batch_id", "late.*")

    def batch_counts(self) -> DataFrame:
        """``topic, batch_id, kept, dropped``: together all usable records."""
        dropped = F.count("late")
        return self._judged().groupBy("topic", "batch_id").agg(
            (F.count(F.lit(1)) - dropped).alias("kept"), dropped.alias("dropped"))


def run_late_rows(spark: SparkSession, sources: dict[str, str], work_dir: str, lateness_seconds: float = 3.0,
                  max_files_per_trigger: int | None = None) -> LateRows:
    """Read what is available of the topics, going on from the checkpoints in ``work_dir``."""
    job = LateRows(spark, work_dir, lateness_seconds)
    run_streams(spark, list(USABLE), sources, job.process, f"{work_dir.rstrip('/')}/checkpoints",
                max_files_per_trigger=max_files_per_trigger)
    return job
