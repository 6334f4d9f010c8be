"""School scorecard as a stream, each day under the dimensions that were valid then.

A business day takes its canteens, staff and school names from the snapshot of
the day before, whatever arrives later. Facts that come before that snapshot
are stored and wait for it. Snapshots are looked up anew with every batch, so a
new one is taken in while the stream runs.

The plans of the single domains know one set of dimensions. To compute many days
in one pass, the ids of facts and dimensions carry their day, so a fact only meets
the rows of its own snapshot.
"""

from __future__ import annotations

import threading
import time
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canteenwatch.operators.latest import latest_by_key
from canteenwatch.plans import checks, dashboards, deliveries, dimensions, samples
from canteenwatch.session import measured_broadcasts
from canteenwatch.sinks.tables import list_children
from canteenwatch.sources.cdc import RECORD_COLUMNS
from canteenwatch.sources.tables import Tables
from canteenwatch.streaming.kpi_stream import CHECKS, DELIVERIES, SAMPLES, run_streams, stored_checks, \
    stored_deliveries, stored_samples
from canteenwatch.streaming.store import FactStore, read_days, write_day_batches

DOMAINS = {topic: domain for domain in (CHECKS, SAMPLES, DELIVERIES) for topic in domain.topics}
SNAPSHOTS = ("staff_snapshot", "canteen_snapshot", "restaurant_info_snapshot")
KEY = ["biz_date", "school_id"]
DAY_LENGTH = len("2025-01-01 ")


def _on_day(day: Column, name: str) -> Column:
    """The id in column ``name`` with its day in front; null stays null."""
    return F.concat(day.cast("string"), F.lit(" "), F.col(name))


def _snapshot_dt(day: date) -> str:
    return (day - timedelta(days=1)).strftime("%Y%m%d")


def scorecard_rows(store: FactStore, days: list[date], tables: Tables, district: str | None) -> DataFrame:
    """The scorecard of ``days``, all of whose snapshots are there. Without a ``district`` nobody must be checked."""
    staff, canteen, restaurants = (tables.snapshot(name, [_snapshot_dt(day) for day in days]) for name in SNAPSHOTS)
    org = dimensions.canteen_org(restaurants)
    headcount = dimensions.headcount(staff, canteen, district).where(F.lit(district is not None))
    school_staff = dimensions.school_headcount(headcount, org)
    staff_org = dimensions.staff_org(staff, restaurants)

    valid = F.date_add(F.to_date("dt", "yyyyMMdd"), 1)
    org = org.withColumns({name: _on_day(valid, name) for name in ("restaurant_id", "organ_no")}).drop("dt")
    school_staff = school_staff.withColumn("organ_no", _on_day(valid, "organ_no")).drop("dt")
    staff_org = staff_org.withColumns({name: _on_day(valid, name) for name in ("id", "organ_no")}).drop("dt")

    day = F.col("biz_date")
    empty = lambda columns: store.spark.createDataFrame([], f"biz_date date, {columns}")
    check_rows = empty("id string, checkNum bigint, execRate double, passRate double")
    sample_rows = empty("schId string, getCnt bigint, standardRate double")
    delivery_rows = empty("schId string, executeRate double, qualifiedRate double, notStandardRate double")
    if (facts := stored_checks(store, days)) is not None:
        check_rows = checks.check_by_school(facts.withColumn("catering_id", _on_day(day, "catering_id")), org, school_staff)
    if (facts := stored_samples(store, days)) is not None:
        sample_rows = samples.sample_by_school(facts.withColumn("person_id", _on_day(day, "person_id")), staff_org)
    if (facts := stored_deliveries(store, days)) is not None:
        headers, lines = facts
        delivery_rows = deliveries.delivery_by_school(
            headers.withColumn("catering_id", _on_day(day, "catering_id")), lines, org)
    rows = dashboards.school_daily(check_rows, sample_rows, delivery_rows, checks.school_name_map(org))
    return rows.withColumn("school_id", F.substr("school_id", F.lit(DAY_LENGTH + 1)))


class ScorecardPublisher:
    """Stores the facts of all topics and publishes the scorecard rows that they or new snapshots change."""

    def __init__(self, tables: Tables, work_dir: str, lateness_hours: float = 48.0, district: str | None = None):
        """``district`` holds for all days; it defaults to the largest one of the newest snapshot at the start."""
        self.spark, self.tables, self.root = tables.spark, tables, work_dir.rstrip("/")
        self.store, self.lateness_hours = FactStore(self.spark, self.root), lateness_hours
        self.queries = []
        self._one_at_a_time = threading.Lock()
        if district is None:
            newest = tables.read("canteen_snapshot").agg(F.max("dt")).first()[0]
            largest = dimensions.largest_district(tables.snapshot("canteen_snapshot", newest)).first() if newest else None
            district = largest["district"] if largest else None
        self.district = district

    def process(self, topic: str, batch: DataFrame, batch_id: int) -> None:
        """Store a batch's facts; publish what they change, and the days whose snapshot has come since."""
        with self._one_at_a_time, measured_broadcasts(self.spark):
            domain = DOMAINS[topic]
            versions = domain.versions[topic](batch.select(*RECORD_COLUMNS))
            days = set(self.store.append(topic, batch_id, versions, self.lateness_hours))
            if days and domain.facts_move:
                days.update(self.store.note_moves(topic, batch_id, sorted(days)))
            self._publish(topic, batch_id, days | self._waiting())

    def refresh(self) -> None:
        """Publish the days whose snapshot has come, without waiting for the next batch of facts."""
        with self._one_at_a_time, measured_broadcasts(self.spark):
            self._publish("snapshots", len(self._days("published/days")), self._waiting())

    def _days(self, folder: str) -> set[date]:
        names = list_children(self.spark, f"{self.root}/{folder}")
        return {date.fromisoformat(name.split("=")[1]) for name in names if name.startswith("biz_date=")}

    def _waiting(self) -> set[date]:
        """Days with facts that were never published."""
        return set().union(*(self._days(f"facts/{topic}") for topic in DOMAINS)) - self._days("published/days")

    def _ready(self, days: set[date]) -> list[date]:
        """Those of ``days`` whose snapshot every table holds."""
        by_dt = {_snapshot_dt(day): day for day in days}
        for name in SNAPSHOTS:
            found = self.tables.snapshot(name, list(by_dt)).select("dt").distinct().collect() if by_dt else []
            by_dt = {row["dt"]: by_dt[row["dt"]] for row in found}
        return sorted(by_dt.values())

    def _publish(self, source: str, batch_id: int, days: set[date]) -> None:
        days = self._ready(days)
        if not days:
            return
        version = F.struct(F.lit(time.time_ns()).alias("read_at"), F.lit(source).alias("topic"), F.lit(batch_id).alias("batch"))
        rows = scorecard_rows(self.store, days, self.tables, self.district).withColumn("_retracted", F.lit(False)).persist()
        before, changed = self._standing(days, (source, batch_id)), rows
        if before is not None:
            gone = before.join(rows, KEY, "left_anti").withColumn("_retracted", F.lit(True))
            changed = rows.subtract(before.select(*rows.columns)).unionByName(gone)
        try:
            write_day_batches(changed.select("*", version.alias("_version"), F.lit(source).alias("t")),
                              f"{self.root}/published/school", batch_id, ["t"])
        finally:
            rows.unpersist()
        # Noted last: a day whose publication was cut short is published again.
        done = self.spark.createDataFrame([(day, source) for day in days], "biz_date date, source string")
        write_day_batches(done.withColumn("t", F.col("source")), f"{self.root}/published/days", batch_id, ["t"])

    def _standing(self, days: list[date] | None, exclude: tuple[str, int] = ("", -1)) -> DataFrame | None:
        """The last published row of each school and day, but for those withdrawn and the batch ``exclude``."""
        log = self.versions(days)
        if log is None:
            return None
        log = log.where(~((F.col("t") == exclude[0]) & (F.col("batch") == exclude[1])))
        values = [name for name in log.columns if name not in (*KEY, "t", "batch", "_version")]
        return latest_by_key(log, KEY, ["_version"], values).where("not _retracted")

    def versions(self, days: list[date] | None = None) -> DataFrame | None:
        """Every published row and withdrawal, or None before the first."""
        return read_days(self.spark, f"{self.root}/published/school", days)

    def scorecard(self) -> DataFrame:
        """The rows that stand now."""
        rows = self._standing(None)
        if rows is None:
            raise ValueError("nothing published yet")
        return rows.drop("_retracted")


def run_scorecard_stream(spark: SparkSession, sources: dict[str, str | DataFrame], tables: Tables, work_dir: str,
                         lateness_hours: float = 48.0, district: str | None = None, trigger_interval: str | None = None,
                         max_files_per_trigger: int | None = None) -> ScorecardPublisher:
    """Run (or, with ``trigger_interval``, start) the streams of all five topics; see ``run_streams``."""
    publisher = ScorecardPublisher(tables, work_dir, lateness_hours, district)
    publisher.queries = run_streams(spark, list(DOMAINS), sources, publisher.process, f"{publisher.root}/checkpoints",
                                    trigger_interval, max_files_per_trigger)
    if not trigger_interval:
        publisher.refresh()
    return publisher
