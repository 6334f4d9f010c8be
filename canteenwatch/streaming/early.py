"""Early results of open days, from counts that every batch adds to.

All figures count distinct things: people checked, samples collected, goods
passed. Each record gives marks such as "this person passed at this school on
this day", and a mark adds to its figure only the first time it is seen. The
marks seen are the state of the streaming query, so a batch costs what its own
records cost, however many the day already has. The counts of a day are few
(one row per school) and are written anew by each batch that changes them.

State of a day is dropped once it closed longer ago than records may be late.
A check that is entered again for another person counts for both of them here;
the full results count it once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from canteenwatch.functions.text import json_payload
from canteenwatch.functions.time import business_date, day_end, wall_millis_to_instant
from canteenwatch.plans import checks, deliveries, samples
from canteenwatch.plans.dashboards import SUMMARY_FIELDS
from canteenwatch.sinks.tables import list_children
from canteenwatch.sources.cdc import parse_changes
from canteenwatch.streaming.kpi_stream import FixedDimensions, record_stream
from canteenwatch.streaming.store import write_day_batches

# The school_id under which the whole district is counted
DISTRICT = ""

# The marks of a large district's open days are too many for the executors' heaps, so they are kept on disk. Each state
# partition has small write buffers of its own: where all partitions share a fixed memory, writes can wait for others.
# Rows are not counted, which would look up every mark once more. Closed days are dropped with the next records, as a
# batch of its own would only read all marks again.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "32",
    "spark.sql.streaming.stateStore.rocksdb.maxWriteBufferNumber": "3",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass
class EarlyDomain:
    """The figures of one domain: how records are marked and counts are published."""
    name: str
    topics: list[str]
    figures: list[str]
    # function(topic -> records, dims, lateness_hours) -> marks
    marks: Callable[[dict[str, DataFrame], FixedDimensions, float], DataFrame]
    # function(counts, dims, keys) -> headline rows, and school rows
    summary: Callable[[DataFrame, FixedDimensions, list[str]], DataFrame]
    schools: Callable[[DataFrame, FixedDimensions, list[str]], DataFrame]
    school_key: str
    school_fields: list[str]


def _on_time(facts: DataFrame, arrived: str, lateness_hours: float) -> DataFrame:
    """Facts that arrived in time, with the close of their day as the stream's clock.

    Records are read about as they arrive, when their own day may still be open, so
    the clock waits a day longer than records may be late.
    """
    lateness = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(lateness_hours) * 3600.0))
    closing = facts.withColumn("day_close", day_end(F.col("biz_date")))
    return (closing.where(F.col(arrived) <= F.col("day_close") + lateness)
            .withWatermark("day_close", f"{int((lateness_hours + 24) * 3600)} seconds"))


def _marks(facts: DataFrame, figures: dict[str, tuple[Column, Column, Column]]) -> DataFrame:
    """One row per figure that a fact counts in, for its school and for the district.

    ``figures`` gives for each figure when a fact counts, the thing counted and its amount.
    """
    found = F.filter(F.array(*[
        F.struct(F.lit(name).alias("figure"), item.cast("string").alias("item"), amount.cast("bigint").alias("amount"),
                 counts.alias("counts")) for name, (counts, item, amount) in figures.items()]), lambda m: m["counts"])
    marked = facts.select("day_close", "biz_date", "organ_no", F.explode(found).alias("mark"))
    return marked.select("day_close", "biz_date", F.explode(F.array(F.lit(DISTRICT), "organ_no")).alias("school_id"),
                         "mark.figure", "mark.item", "mark.amount")


def _at_schools(facts: DataFrame, dims: FixedDimensions) -> DataFrame:
    mapped = dims.canteen_org().where("organ_no is not null").select(F.col("restaurant_id").alias("catering_id"), "organ_no")
    return facts.join(mapped, "catering_id")


def _check_marks(records: dict[str, DataFrame], dims: FixedDimensions, lateness_hours: float) -> DataFrame:
    found = None
    for topic, versions, passed in (("normal_check_cdc", checks.normal_check_versions, True),
                                    ("abnormal_check_cdc", checks.abnormal_check_versions, False)):
        facts = versions(records[topic]).where("sign_ms is not null and safeter_id is not null").select(
            "timestamp", "catering_id", "safeter_id", business_date(wall_millis_to_instant(F.col("sign_ms"))).alias("biz_date"))
        person = F.col("safeter_id")
        marks = _marks(_at_schools(_on_time(facts, "timestamp", lateness_hours), dims), {
            "checked": (F.lit(True), person, F.lit(1)), "passed": (F.lit(passed), person, F.lit(1))})
        found = marks if found is None else found.unionByName(marks)
    return found


def _sample_marks(records: dict[str, DataFrame], dims: FixedDimensions, lateness_hours: float) -> DataFrame:
    facts = samples.sample_versions(records["sample_cdc"]).where("servings is not null and modify_date is not null")
    facts = _on_time(facts.withColumn("biz_date", business_date(F.col("modify_date"))), "timestamp", lateness_hours)
    scoped = facts.join(dims.staff_org().select(F.col("id").alias("person_id"), "organ_no"), "person_id")
    sample, named = F.col("id"), F.col("id").isNotNull()
    return _marks(scoped, {
        "sampleNum": (F.lit(True), F.to_json(F.struct("id", "servings", "person_id")), F.col("servings")),
        "getCnt": (named, sample, F.lit(1)), "compliant": (named & samples.is_compliant(), sample, F.lit(1))})


def _delivery_marks(records: dict[str, DataFrame], dims: FixedDimensions, lateness_hours: float) -> DataFrame:
    """Deliveries count by themselves, goods once their delivery is accepted on the same day."""
    headers, lines = (_on_time(deliveries.stamped_updates(parse_changes(records[topic], topic), columns), "event_ts",
                               lateness_hours)
                      for topic, columns in (("delivery_cdc", deliveries.HEADER_COLUMNS),
                                             ("delivery_line_cdc", deliveries.LINE_COLUMNS)))
    headers = _at_schools(headers, dims)
    delivery, status = F.col("id"), F.col("status")
    of_headers = _marks(headers, {
        "seen": (F.lit(True), F.lit(""), F.lit(1)), "started": (status.isin("2", "3"), delivery, F.lit(1)),
        "accepted": (status == "3", delivery, F.lit(1))})
    accepted = headers.where(status == "3").select("day_close", F.col("id").alias("distribution_id"), "organ_no")
    goods = lines.where("distribution_sku_name is not null").join(accepted, ["day_close", "distribution_id"])
    name, passed = F.col("distribution_sku_name"), F.col("valid_result") == "1"
    return of_headers.unionByName(_marks(goods, {
        "inspected": (F.lit(True), name, F.lit(1)), "passed": (passed, name, F.lit(1)),
        "full": (passed & deliveries.numeric_full(), name, F.lit(1))}))


CHECKS = EarlyDomain(
    "check", ["normal_check_cdc", "abnormal_check_cdc"], ["checked", "passed"], _check_marks,
    lambda counts, dims, keys: checks.summary_rates(counts, dims.headcount(), keys),
    lambda counts, dims, keys: checks.published_school_rows(
        checks.school_rates(counts, dims.canteen_org(), dims.school_headcount(), keys)), "id", checks.BOARD_FIELDS)
SAMPLES = EarlyDomain(
    "sample", ["sample_cdc"], ["sampleNum", "getCnt", "compliant"], _sample_marks,
    lambda counts, dims, keys: samples.summary_rates(counts, keys),
    lambda counts, dims, keys: samples.published_school_rows(samples.school_rates(counts, dims.staff_org(), keys)),
    "schId", samples.BOARD_FIELDS)


def _delivery_schools(counts: DataFrame, dims: FixedDimensions, keys: list[str]) -> DataFrame:
    rows = deliveries.rates(counts, [*keys, "organ_no"]).where((F.col("started") > 0) & deliveries.is_plausible())
    return rows.join(deliveries.school_name_map(dims.canteen_org()), "organ_no", "left").withColumnRenamed("organ_no", "schId")


DELIVERIES = EarlyDomain(
    "delivery", ["delivery_cdc", "delivery_line_cdc"], ["seen", "started", "accepted", "inspected", "passed", "full"],
    _delivery_marks, lambda counts, dims, keys: deliveries.rates(counts, keys).where(deliveries.is_plausible()),
    _delivery_schools, "schId", deliveries.BOARD_FIELDS)
DOMAINS = (CHECKS, SAMPLES, DELIVERIES)


class EarlyResults:
    """The counts of one domain's days, one version for each batch that changed them."""

    def __init__(self, spark: SparkSession, domain: EarlyDomain, dims, work_dir: str):
        self.spark, self.domain, self.dims = spark, domain, FixedDimensions(dims)
        self.root = work_dir.rstrip("/")
        self.path = f"{self.root}/counts"
        self.schema = ", ".join(["school_id string", *[f"{f} bigint" for f in domain.figures], "changed boolean",
                                 "biz_date date", "batch bigint"])

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*folders)

    def _before(self, days, batch_id: int) -> DataFrame | None:
        """The last counts of ``days`` that an earlier batch wrote."""
        folders = []
        for day in days:
            folder = f"{self.path}/biz_date={day.isoformat()}"
            batches = [int(name.split("=")[1]) for name in list_children(self.spark, folder) if name.startswith("batch=")]
            earlier = [number for number in batches if number < batch_id]
            if earlier:
                folders.append(f"{folder}/batch={max(earlier)}")
        return self._read(folders) if folders else None

    def add(self, marks: DataFrame, batch_id: int) -> None:
        """Add marks not seen before to the counts of their days; a repeated batch replaces its own version."""
        figures = self.domain.figures
        new = marks.groupBy("biz_date", "school_id").agg(
            *[F.sum(F.when(F.col("figure") == f, F.col("amount")).otherwise(0)).alias(f) for f in figures],
            F.lit(True).alias("changed")).persist()
        try:
            days = [row["biz_date"] for row in new.select("biz_date").distinct().collect()]
            if not days:
                return
            counts, before = new, self._before(days, batch_id)
            if before is not None:
                counts = new.unionByName(before.withColumn("changed", F.lit(False)).select(*new.columns))
                counts = counts.groupBy("biz_date", "school_id").agg(
                    *[F.sum(f).alias(f) for f in figures], F.max("changed").alias("changed"))
            # One file a day; stateful streams run without the adaptive step that would see to it
            write_day_batches(counts.repartition("biz_date"), self.path, batch_id)
        finally:
            new.unpersist()

    def versions(self) -> DataFrame:
        """Every early result: ``domain, biz_date, school_id, batch, payload``.

        ``school_id`` is empty for the district's headline; the payload is the
        figures as JSON, or null where they are withheld, which also takes back
        what an earlier batch gave. Each batch gives the rows that it changed.
        """
        if not list_children(self.spark, self.path):
            return self.spark.createDataFrame(
                [], "domain string, biz_date date, school_id string, batch bigint, payload string")
        counts, keys = self._read([self.path]).where("changed"), ["biz_date", "batch"]
        domain, district = self.domain, F.col("school_id") == DISTRICT
        headline = domain.summary(counts.where(district), self.dims, keys)
        schools = domain.schools(counts.where(~district).withColumnRenamed("school_id", "organ_no"), self.dims, keys)
        parts = [rows.select(*keys, school.alias("school_id"), json_payload({f: F.col(f) for f in fields}).alias("payload"))
                 for rows, school, fields in ((headline, F.lit(DISTRICT), SUMMARY_FIELDS[domain.name]),
                                              (schools, F.col(domain.school_key), domain.school_fields))]
        shown = counts.select(*keys, "school_id").join(parts[0].unionByName(parts[1]), [*keys, "school_id"], "left")
        return shown.select(F.lit(domain.name).alias("domain"), "biz_date", "school_id", "batch", "payload")


def start_early_results(spark: SparkSession, domain: EarlyDomain, sources: dict[str, str | DataFrame], dims, work_dir: str,
                        interval: str = "3 seconds", lateness_hours: float = 48.0, max_files_per_trigger: int | None = None,
                        state_partitions: int | None = None) -> tuple[EarlyResults, StreamingQuery]:
    """Start the early results of ``domain``; returns them with the running query.

    The first start sets the number of state partitions for good, by default
    one for each core that the application has.
    """
    results = EarlyResults(spark, domain, dims, work_dir)
    records = {topic: record_stream(spark, sources[topic], max_files_per_trigger) for topic in domain.topics}
    marks = domain.marks(records, results.dims, lateness_hours)
    first_seen = marks.dropDuplicates(["day_close", "biz_date", "school_id", "figure", "item"])
    settings = {"spark.sql.shuffle.partitions": str(state_partitions or spark.sparkContext.defaultParallelism)} | STATE_SETTINGS
    before = {name: spark.conf.get(name, None) for name in settings}
    try:  # a query keeps the settings that it was started with
        for name, value in settings.items():
            spark.conf.set(name, value)
        query = (first_seen.writeStream.foreachBatch(results.add).trigger(processingTime=interval)
                 .option("checkpointLocation", f"{results.root}/checkpoint").start())
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    return results, query
