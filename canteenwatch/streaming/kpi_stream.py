"""Streaming KPI publishers for checks, samples and deliveries.

One streaming query per raw topic.  In ``foreachBatch`` each query stores
its cleaned fact versions (``FactStore``), then recomputes every business
day the batch touched with the same functions as the batch jobs, reading
only those days' partitions and the current dimensions.  It publishes:

* the summary row of each changed day, withdrawn when the day no longer has one,
* only the school rows that differ from the last published version (and a
  retraction for a row that became withheld),
* the complete board of each changed day, empty when its last school went.

With ``messages`` each of these also goes out as a JSON message, to one topic
per domain and kind; a withdrawal is a message without a value.

Everything a batch publishes goes to folders named after the topic and
batch id, so a retried batch replaces its own output.  Published rows carry
``_version`` = (time the facts were read, topic, batch id), so when several
topic queries publish the same day, the latest read wins.
"""

from __future__ import annotations

import threading
import time
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteenwatch.functions.text import json_payload
from canteenwatch.functions.time import business_date, wall_millis_to_instant
from canteenwatch.operators.latest import latest_by_key
from canteenwatch.plans import checks, deliveries, samples
from canteenwatch.plans.dashboards import SUMMARY_FIELDS
from canteenwatch.sinks.tables import list_children
from canteenwatch.sources.cdc import RECORD_COLUMNS
from canteenwatch.streaming.store import FactStore, read_days, write_day_batches


@dataclass
class Domain:
    """How one KPI domain turns stored facts into published results."""
    name: str
    topics: list[str]
    school_key: str
    # topic -> function(records) -> cleaned versions with event_ts and biz_date
    versions: dict[str, Callable[[DataFrame], DataFrame]]
    # function(store, days, dims) -> (summary, school rows, board)
    compute: Callable
    # whether a later version can move a fact to another business day
    facts_move: bool = False


# ------------------------------------------------------------------ checks

def _check_versions(fn):
    def build(records: DataFrame) -> DataFrame:
        v = fn(records).where(F.col("sign_ms").isNotNull())
        v = v.select("partition", "offset", "timestamp", "id", "catering_id", "safeter_id", "sign_ms")
        ts = wall_millis_to_instant(F.col("sign_ms"))
        return v.withColumn("event_ts", ts).withColumn("biz_date", business_date(ts))
    return build


def stored_checks(store: FactStore, days) -> DataFrame | None:
    """The check facts of ``days``, or None when no check is stored for them."""
    parts = []
    for topic, flag in (("normal_check_cdc", "1"), ("abnormal_check_cdc", "2")):
        v = store.versions(topic, days)
        if v is None:
            continue
        moved = store.moved(topic)
        if moved is not None:  # a check counts only on the day of its latest version
            v = v.unionByName(moved)
        latest = latest_by_key(v, ["id"], checks.RECORD_ORDER, ["catering_id", "safeter_id", "event_ts", "biz_date"])
        if days is not None:
            latest = latest.where(F.col("biz_date").isin(days))
        parts.append(latest.withColumn("flag", F.lit(flag)))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _check_compute(store, days, dims):
    facts = stored_checks(store, days)
    if facts is None:
        return None
    org = dims.canteen_org()
    school_rows = checks.check_by_school(facts, org, dims.school_headcount())
    return checks.check_summary(facts, dims.headcount(), org), school_rows, school_rows


CHECKS = Domain("check", ["normal_check_cdc", "abnormal_check_cdc"], "id",
                {"normal_check_cdc": _check_versions(checks.normal_check_versions),
                 "abnormal_check_cdc": _check_versions(checks.abnormal_check_versions)},
                _check_compute, facts_move=True)


# ----------------------------------------------------------------- samples

def sample_stream_versions(records: DataFrame) -> DataFrame:
    usable = samples.sample_versions(records).where(F.col("servings").isNotNull() & F.col("modify_date").isNotNull())
    facts = usable.withColumn("biz_date", business_date(F.col("modify_date")))
    return facts.select(*samples.SAMPLE_FACT_COLUMNS, "timestamp", F.col("modify_date").alias("event_ts")).distinct()


def stored_samples(store: FactStore, days) -> DataFrame | None:
    """The sample facts of ``days``, or None when there are none."""
    v = store.versions("sample_cdc", days)
    return None if v is None else v.select(*samples.SAMPLE_FACT_COLUMNS).distinct()


def _sample_compute(store, days, dims):
    facts = stored_samples(store, days)
    if facts is None:
        return None
    staff_org = dims.staff_org()
    school_rows = samples.sample_by_school(facts, staff_org)
    return samples.sample_summary(facts, staff_org), school_rows, school_rows


SAMPLES = Domain("sample", ["sample_cdc"], "schId", {"sample_cdc": sample_stream_versions}, _sample_compute)


# -------------------------------------------------------------- deliveries

def stored_deliveries(store: FactStore, days) -> tuple[DataFrame, DataFrame] | None:
    """The delivery headers and lines of ``days``, or None when there is no header."""
    headers = store.versions("delivery_cdc", days)
    lines = store.versions("delivery_line_cdc", days)
    if headers is None:
        return None
    headers = headers.select(*deliveries.HEADER_COLUMNS, "event_ts", "biz_date", "event_time_local").distinct()
    if lines is None:
        lines = store.spark.createDataFrame([], "id string, distribution_id string, distribution_sku_name string, "
                                                "valid_result string, valid_quantity string, "
                                                "distribution_quantity string, event_ts timestamp, biz_date date, "
                                                "event_time_local string")
    return headers, lines.select(*deliveries.LINE_COLUMNS, "event_ts", "biz_date", "event_time_local").distinct()


def _delivery_compute(store, days, dims):
    facts = stored_deliveries(store, days)
    if facts is None:
        return None
    headers, lines = facts
    org = dims.canteen_org()
    school_rows = deliveries.delivery_by_school(headers, lines, org)
    return deliveries.delivery_summary(headers, lines, org), school_rows, school_rows


DELIVERIES = Domain("delivery", ["delivery_cdc", "delivery_line_cdc"], "schId",
                    {"delivery_cdc": deliveries.delivery_etl, "delivery_line_cdc": deliveries.delivery_line_clean},
                    _delivery_compute)

BOARD_FIELDS = {"check": checks.BOARD_FIELDS, "sample": samples.BOARD_FIELDS, "delivery": deliveries.BOARD_FIELDS}
MESSAGE_KINDS = ("summary", "school", "board")
MESSAGE_SCHEMA = "key string, value string, _version struct<read_at: bigint, topic: string, batch: bigint>"
BOARDS = {"check": checks.check_board, "sample": samples.sample_board, "delivery": deliveries.delivery_board}


# --------------------------------------------------------------- publisher

class FixedDimensions:
    """Dimensions of one snapshot date, built once and kept for every micro-batch.

    They are small next to the facts (one row per canteen, school or staff
    member) and do not change while the job runs at a fixed date.
    """

    def __init__(self, dims):
        self._dims, self._built = dims, {}

    def _get(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = getattr(self._dims, name)().persist()
        return self._built[name]

    def canteen_org(self) -> DataFrame:
        return self._get("canteen_org")

    def headcount(self) -> DataFrame:
        return self._get("headcount")

    def school_headcount(self) -> DataFrame:
        return self._get("school_headcount")

    def staff_org(self) -> DataFrame:
        return self._get("staff_org")


class KpiPublisher:
    """Stores facts and publishes one domain's results from ``foreachBatch``."""

    def __init__(self, spark: SparkSession, domain: Domain, dims, work_dir: str, lateness_hours: float = 30.0,
                 emit_unchanged: bool = False, messages: bool = False):
        """``emit_unchanged`` publishes every school row of a changed day, not only the changed ones."""
        self.spark, self.domain = spark, domain
        self.emit_unchanged, self.messages = emit_unchanged, messages
        self.queries = []  # running queries, when started with a trigger interval
        self._one_at_a_time = threading.Lock()
        self.dims = FixedDimensions(dims)
        self.root = work_dir.rstrip("/")
        self.store = FactStore(spark, self.root)
        self.lateness_hours = lateness_hours

    def _published(self, kind: str, days=None) -> DataFrame | None:
        return read_days(self.spark, f"{self.root}/published/{kind}", days)

    def _last_published_schools(self, days, exclude: tuple[str, int]) -> DataFrame | None:
        log = self._published("school", days)
        if log is None:
            return None
        log = log.where(~((F.col("t") == exclude[0]) & (F.col("batch") == exclude[1])))
        key = ["biz_date", self.domain.school_key]
        cols = [c for c in log.columns if c not in key + ["t", "batch", "_version"]]
        latest = latest_by_key(log, key, ["_version"], cols)
        return latest.where(~F.col("_retracted")).drop("_retracted")

    def process(self, topic: str, batch: DataFrame, batch_id: int) -> None:
        """Store a batch's facts and publish what they change.

        The topics' queries take turns, since each compares with what was published last.
        """
        with self._one_at_a_time:
            self._publish(topic, batch, batch_id)

    def _publish(self, topic: str, batch: DataFrame, batch_id: int) -> None:
        versions = self.domain.versions[topic](batch.select(*RECORD_COLUMNS))
        days = self.store.append(topic, batch_id, versions, self.lateness_hours)
        if not days:
            return
        if self.domain.facts_move:
            days = sorted({*days, *self.store.note_moves(topic, batch_id, days)})
        read_at = time.time_ns()
        result = self.domain.compute(self.store, days, self.dims)
        if result is None:
            return
        summary, school_rows, _ = result
        version = F.struct(F.lit(read_at).alias("read_at"), F.lit(topic).alias("topic"), F.lit(batch_id).alias("batch"))
        tag = [version.alias("_version"), F.lit(topic).alias("t")]
        touched = self.spark.createDataFrame([(day,) for day in days], "biz_date date")

        prev = self._last_published_schools(days, (topic, batch_id))
        current = school_rows.withColumn("_retracted", F.lit(False))
        changed = current
        if prev is not None:
            key = ["biz_date", self.domain.school_key]
            if not self.emit_unchanged:
                changed = current.subtract(prev.withColumn("_retracted", F.lit(False)).select(*current.columns))
            gone = (prev.join(school_rows.select(*key), key, "left_anti")
                    .withColumn("_retracted", F.lit(True)).select(*current.columns))
            changed = changed.unionByName(gone)
        out = f"{self.root}/published"
        write_day_batches(changed.select("*", *tag), f"{out}/school", batch_id, ["t"])
        # A day without a summary or a school says so, or its last one would stand for ever.
        summary = touched.join(summary.withColumn("_retracted", F.lit(False)), "biz_date", "left")
        write_day_batches(summary.fillna(True, ["_retracted"]).select("*", *tag), f"{out}/summary", batch_id, ["t"])
        latest = self._last_published_schools(days, ("", -1))
        if latest is not None:
            board = touched.join(BOARDS[self.domain.name](latest), "biz_date", "left")
            board = board.fillna(0, ["schools"]).fillna("[]", ["board"])
            write_day_batches(board.select("*", *tag), f"{out}/board", batch_id, ["t"])
        if self.messages:
            self._send(days, topic, batch_id)

    def _send(self, days, topic: str, batch_id: int) -> None:
        """Write the batch's published rows as messages, each kind to its own topic."""
        fields = {"summary": SUMMARY_FIELDS[self.domain.name], "school": BOARD_FIELDS[self.domain.name]}
        for kind in MESSAGE_KINDS:
            rows = self._published(kind, days)
            if rows is None:
                continue
            rows = rows.where((F.col("t") == topic) & (F.col("batch") == batch_id))
            if kind == "board":
                standing, payload = F.col("schools") > 0, F.col("board")
            else:
                standing, payload = ~F.col("_retracted"), json_payload({name: F.col(name) for name in fields[kind]})
            school = F.col(self.domain.school_key) if kind == "school" else F.lit("")
            (rows.select(F.to_json(F.struct("biz_date", school.alias("school_id"))).alias("key"),
                         F.when(standing, payload).alias("value"), "_version")
             .write.mode("overwrite").parquet(f"{self.root}/topics/{self.domain.name}_{kind}/t={topic}/batch={batch_id}"))

    def standing_messages(self) -> DataFrame:
        """The last message of every figure that was not withdrawn: ``domain, kind, biz_date, school_id, payload``."""
        found = self.spark.createDataFrame([], "domain string, kind string, biz_date date, school_id string, payload string")
        for kind in MESSAGE_KINDS:
            path = f"{self.root}/topics/{self.domain.name}_{kind}"
            if not list_children(self.spark, path):
                continue
            last = latest_by_key(self.spark.read.schema(MESSAGE_SCHEMA).parquet(path), ["key"], ["_version"], ["value"])
            key = F.from_json("key", "biz_date date, school_id string")
            found = found.unionByName(last.where("value is not null").select(
                F.lit(self.domain.name).alias("domain"), F.lit(kind).alias("kind"), key["biz_date"].alias("biz_date"),
                F.coalesce(key["school_id"], F.lit("")).alias("school_id"), F.col("value").alias("payload")))
        return found

    def wait_for_results(self, poll_seconds: float = 0.5) -> None:
        """Return once something is published or no query runs any more; raise what stopped a query."""
        while not list_children(self.spark, f"{self.root}/published/summary"):
            for query in self.queries:
                if query.exception():
                    raise query.exception()
            if not any(query.isActive for query in self.queries):
                return
            time.sleep(poll_seconds)

    def board_versions(self) -> DataFrame:
        """Every published board: ``biz_date, schools, board`` plus the publishing topic and batch."""
        boards = self._published("board")
        if boards is None:
            raise ValueError("nothing published yet")
        return boards.select("biz_date", "schools", "board", F.col("_version.topic").alias("topic"),
                             F.col("_version.batch").alias("batch"), F.col("_version.read_at").alias("read_at"))

    def summary_versions(self) -> DataFrame:
        """Every published summary row with the publishing topic and batch; withdrawals are left out."""
        rows = self._published("summary")
        if rows is None:
            raise ValueError("nothing published yet")
        rows = rows.where("not _retracted").drop("_retracted")
        cols = [c for c in rows.columns if c not in ("biz_date", "t", "batch", "_version")]
        return rows.select("biz_date", *cols, F.col("_version.topic").alias("topic"),
                           F.col("_version.batch").alias("batch"))

    def final_school_rows(self) -> DataFrame:
        """The last published row of every (day, school) that is not retracted."""
        rows = self._last_published_schools(None, ("", -1))
        if rows is None:
            raise ValueError("nothing published yet")
        return rows


RECORD_SCHEMA = "key string, value string, partition int, offset bigint, timestamp timestamp"


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream reads folders; a topic stored as one file is read through its folder and name."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return p.getParent().toString(), p.getName()
    return path, None


def record_stream(spark: SparkSession, source: str | DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic's records as a stream; a streaming DataFrame is taken as it is."""
    if not isinstance(source, str):
        return source
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name_filter = stream_location(spark, source)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    return reader.parquet(folder)


def run_streams(spark: SparkSession, topics: list[str], sources: dict[str, str | DataFrame], handler, checkpoint_root: str,
                trigger_interval: str | None = None, max_files_per_trigger: int | None = None):
    """Start one streaming query per topic feeding ``handler(topic, batch_df, batch_id)``.

    A source is a folder or file of records, or any streaming DataFrame with the
    columns ``key, value, partition, offset, timestamp``, such as ``broker_records``.

    With ``trigger_interval`` (e.g. '3 seconds') the queries run
    continuously and are returned; otherwise each processes what is
    available and stops, one topic after the other.
    """
    started = []
    for topic in topics:
        stream = record_stream(spark, sources[topic], max_files_per_trigger)
        writer = (stream.writeStream
                  .foreachBatch(lambda df, batch_id, topic=topic: handler(topic, df, batch_id))
                  .option("checkpointLocation", f"{checkpoint_root}/{topic}"))
        if trigger_interval:
            started.append(writer.trigger(processingTime=trigger_interval).start())
        else:
            query = writer.trigger(availableNow=True).start()
            query.awaitTermination()
            started.append(query)
    return started


def run_kpi_stream(spark: SparkSession, domain: Domain, sources: dict[str, str | DataFrame], dims, work_dir: str,
                   lateness_hours: float = 30.0, trigger_interval: str | None = None,
                   max_files_per_trigger: int | None = None, emit_unchanged: bool = False,
                   messages: bool = False) -> KpiPublisher:
    """Run (or start) the KPI streams of ``domain``; returns the publisher holding the results.

    With ``trigger_interval`` the streams go on in the background (``publisher.queries``)
    and the first results are waited for.
    """
    publisher = KpiPublisher(spark, domain, dims, work_dir, lateness_hours, emit_unchanged, messages)
    queries = run_streams(spark, domain.topics, sources, publisher.process, f"{work_dir.rstrip('/')}/checkpoints",
                          trigger_interval, max_files_per_trigger)
    if trigger_interval:
        publisher.queries = queries
        publisher.wait_for_results()
    return publisher
