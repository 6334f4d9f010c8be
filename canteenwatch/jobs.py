"""Table-level jobs: each reads the stored tables under ``base_dir`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Each composes the
plan functions of ``canteenwatch.plans`` over the raw topics and snapshots;
nothing is collected to Spark's driver.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteenwatch.config import DEFAULT_SNAPSHOT_DT
from canteenwatch.functions.numbers import whole_number
from canteenwatch.functions.time import iso_instant, utc_instant
from canteenwatch.operators.diff import restatement, rows_not_in
from canteenwatch.operators.latest import latest_by_key
from canteenwatch.plans import checks, dashboards, deliveries, dimension_log, dimensions, followup, history, \
    messages, quality, samples, state
from canteenwatch.session import run_dir
from canteenwatch.sinks.tables import KeyedTable, append_messages, overwrite_days, replace_days, write_slices
from canteenwatch.sources.cdc import TOPIC_FIELDS
from canteenwatch.sources.tables import SNAPSHOTS, TOPICS, Tables


class Dimensions:
    """The dimensions of one snapshot date, with ``dt`` dropped."""

    def __init__(self, tables: Tables, dt: str = DEFAULT_SNAPSHOT_DT, district: str | None = None):
        self.t, self.dt, self.district = tables, dt, district

    def _snap(self, name):
        return self.t.snapshot(name, [self.dt])

    def canteen_school(self) -> DataFrame:
        return dimensions.canteen_school(self._snap("canteen_snapshot"), self._snap("school_snapshot")).drop("dt")

    def counted_staff(self) -> DataFrame:
        return dimensions.checked_staff(self._snap("staff_snapshot"), self._snap("canteen_snapshot"),
                                        self.district).drop("dt")

    def headcount(self) -> DataFrame:
        return dimensions.headcount(self._snap("staff_snapshot"), self._snap("canteen_snapshot"),
                                    self.district).drop("dt")

    def canteen_org(self) -> DataFrame:
        return dimensions.canteen_org(self._snap("restaurant_info_snapshot")).drop("dt")

    def staff_org(self) -> DataFrame:
        return dimensions.staff_org(self._snap("staff_snapshot"), self._snap("restaurant_info_snapshot")).drop("dt")

    def school_headcount(self) -> DataFrame:
        hc = dimensions.headcount(self._snap("staff_snapshot"), self._snap("canteen_snapshot"), self.district)
        org = dimensions.canteen_org(self._snap("restaurant_info_snapshot"))
        return dimensions.school_headcount(hc, org).drop("dt")


# ---------------------------------------------------------------- dimensions

def dim_canteen_school(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT) -> DataFrame:
    """Canteens whose school has a name, with that name."""
    return Dimensions(Tables(spark, base_dir), dt).canteen_school()


def dim_headcount(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT,
                  district: str | None = None) -> DataFrame:
    """Staff who must take the daily check, per canteen of the district."""
    return Dimensions(Tables(spark, base_dir), dt, district).headcount()


def dim_canteen_org(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT) -> DataFrame:
    """Canteen to school id and name."""
    return Dimensions(Tables(spark, base_dir), dt).canteen_org()


def dim_staff_org(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT) -> DataFrame:
    """Staff member to the school of their canteen."""
    return Dimensions(Tables(spark, base_dir), dt).staff_org()


def school_headcount(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT,
                     district: str | None = None) -> DataFrame:
    """Staff each school must check per day."""
    return Dimensions(Tables(spark, base_dir), dt, district).school_headcount()


# -------------------------------------------------------------------- checks

def _check_topics(t: Tables):
    return t.topic("normal_check_cdc"), t.topic("abnormal_check_cdc")


def normal_check_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start-of-shift checks with true event time and business day."""
    return checks.normal_check_clean(Tables(spark, base_dir).topic("normal_check_cdc"))


def abnormal_check_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Abnormal checks with photo pair and decoded findings."""
    t = Tables(spark, base_dir)
    return checks.abnormal_check_clean(t.topic("abnormal_check_cdc"), t.enquiry_items())


def hand_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label text of the palm and back findings of each abnormal check."""
    return abnormal_check_clean(spark, base_dir).select("id", "hand_info")


def symptom_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questionnaire symptom labels of each abnormal check."""
    return abnormal_check_clean(spark, base_dir).select("id", "enquiry_item")


def _check_kpi_inputs(spark, base_dir, dt, district):
    t = Tables(spark, base_dir)
    normal, abnormal = _check_topics(t)
    return checks.check_kpi_facts(normal, abnormal), Dimensions(t, dt, district)


def check_summary(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT,
                  district: str | None = None) -> DataFrame:
    """District check headline per business day."""
    facts, dims = _check_kpi_inputs(spark, base_dir, dt, district)
    return checks.check_summary(facts, dims.headcount(), dims.canteen_org())


def check_summary_since_start(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT,
                              district: str | None = None) -> DataFrame:
    """District check headline over the whole span without a daily reset."""
    facts, dims = _check_kpi_inputs(spark, base_dir, dt, district)
    return checks.check_summary_since_start(facts, dims.headcount(), dims.canteen_org())


def check_by_school(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT,
                    district: str | None = None) -> DataFrame:
    """Published per-school daily check KPIs."""
    facts, dims = _check_kpi_inputs(spark, base_dir, dt, district)
    return checks.check_by_school(facts, dims.canteen_org(), dims.school_headcount())


def check_board(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT,
                district: str | None = None) -> DataFrame:
    """One JSON board per business day of the published school check rows."""
    return checks.check_board(check_by_school(spark, base_dir, dt, district))


def never_passed_staff(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT) -> DataFrame:
    """Per school and day, staff who failed and never passed a check that day."""
    facts, dims = _check_kpi_inputs(spark, base_dir, dt, None)
    return checks.never_passed_staff(facts, dims.canteen_org())


def staff_daily_check_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per staff member and day: check counts, first check and pass status."""
    t = Tables(spark, base_dir)
    return checks.staff_daily_check_status(checks.check_kpi_facts(*_check_topics(t)))


def unchecked_staff(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT,
                    district: str | None = None) -> DataFrame:
    """Per day, the staff who had to check and have no check at all."""
    facts, dims = _check_kpi_inputs(spark, base_dir, dt, district)
    return checks.unchecked_staff(facts, dims.counted_staff())


def finding_counts_by_school(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT) -> DataFrame:
    """Per school and day, abnormal checks carrying each hand finding and symptom."""
    t = Tables(spark, base_dir)
    decoded = checks.abnormal_check_decoded(t.topic("abnormal_check_cdc"), t.enquiry_items())
    return checks.finding_counts_by_school(decoded, Dimensions(t, dt).canteen_org())


def late_fact_report(spark: SparkSession, base_dir: str, lateness_hours: float = 0.0) -> DataFrame:
    """Check facts whose record arrived after their business day closed."""
    t = Tables(spark, base_dir)
    normal, abnormal = _check_topics(t)
    return checks.late_fact_report(checks.check_kpi_facts(normal, abnormal),
                                   checks.check_arrivals(normal, abnormal), lateness_hours)


def approx_distinct_checked_staff(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT,
                                  relative_error: float = 0.01) -> DataFrame:
    """Per school, an estimate of distinct staff checked over the whole span (HyperLogLog++)."""
    facts, dims = _check_kpi_inputs(spark, base_dir, dt, None)
    mapped = dims.canteen_org().where(F.col("organ_no").isNotNull()).select(
        F.col("restaurant_id").alias("catering_id"), "organ_no")
    return (facts.join(mapped, "catering_id").groupBy("organ_no")
            .agg(F.approx_count_distinct("safeter_id", relative_error).cast("double").alias("approx_staff")))


# ------------------------------------------------------------------- samples

def sample_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collected sample versions with parsed times and business day."""
    return samples.sample_facts(Tables(spark, base_dir).topic("sample_cdc"))


def _sample_inputs(spark, base_dir, dt):
    t = Tables(spark, base_dir)
    return samples.sample_facts(t.topic("sample_cdc")), Dimensions(t, dt).staff_org()


def sample_summary(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT) -> DataFrame:
    """District food-sample retention headline per business day."""
    return samples.sample_summary(*_sample_inputs(spark, base_dir, dt))


def sample_by_school(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT) -> DataFrame:
    """Published per-school daily food-sample KPIs."""
    return samples.sample_by_school(*_sample_inputs(spark, base_dir, dt))


def sample_board(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT) -> DataFrame:
    """One JSON board per business day of the published school sample rows."""
    return samples.sample_board(sample_by_school(spark, base_dir, dt))


def sample_summary_window(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT) -> DataFrame:
    """District sample headline with its business-day window bounds."""
    return samples.sample_summary_window(sample_summary(spark, base_dir, dt))


def sample_summary_latest_state(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT) -> DataFrame:
    """District sample headline over each sample's latest collected version only."""
    return samples.sample_summary_latest_state(*_sample_inputs(spark, base_dir, dt))


def sample_retention_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per collected sample: first day, longest retention, 48-hour compliance."""
    return samples.sample_retention_detail(sample_facts(spark, base_dir))


def sample_label_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verified sample labels with true time and business day."""
    return samples.sample_label_facts(Tables(spark, base_dir).topic("sample_label_cdc"))


def distinct_dishes(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT) -> DataFrame:
    """Distinct dishes with a verified label per day at known canteens."""
    t = Tables(spark, base_dir)
    return samples.distinct_dishes(samples.sample_label_facts(t.topic("sample_label_cdc")),
                                   Dimensions(t, dt).canteen_org())


def sample_school_at_collection(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT) -> DataFrame:
    """Canteen and school of each collected sample at its collection and today."""
    t = Tables(spark, base_dir)
    return history.sample_schools(t.topic("sample_cdc"), t.snapshot("staff_snapshot", dt),
                                  t.read("restaurant_info_snapshot"), t.snapshot("restaurant_info_snapshot", dt))


def food_after_failed_check(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT) -> DataFrame:
    """Samples of meals whose cook had failed that day's check and not passed again before."""
    t = Tables(spark, base_dir)
    return followup.food_after_failed_check(checks.check_kpi_facts(*_check_topics(t)),
                                            state.sample_state(t.topic("sample_cdc")), Dimensions(t, dt).staff_org())


def failed_check_followup(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT) -> DataFrame:
    """Failed checks with their findings, the person's next pass that day and the supervisor's review."""
    t = Tables(spark, base_dir)
    normal, abnormal = _check_topics(t)
    return followup.failed_check_followup(
        checks.abnormal_check_clean(abnormal, t.enquiry_items()), checks.check_kpi_facts(normal, abnormal), abnormal,
        state.abnormal_review_state(abnormal), Dimensions(t, dt).canteen_org())


def kpi_coverage(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT) -> DataFrame:
    """Per domain and day, how many facts reach a school, and why the others count nowhere."""
    t = Tables(spark, base_dir)
    return followup.kpi_coverage(
        checks.check_kpi_facts(*_check_topics(t)), samples.sample_facts(t.topic("sample_cdc")),
        deliveries.delivery_etl(t.topic("delivery_cdc")), t.snapshot("staff_snapshot", dt), Dimensions(t, dt).canteen_org())


# ---------------------------------------------------------------- deliveries

def delivery_line_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned delivery lines (inspection results) with record time."""
    return deliveries.delivery_line_clean(Tables(spark, base_dir).topic("delivery_line_cdc"))


def deleted_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery ids removed at the source."""
    return deliveries.deleted_deliveries(Tables(spark, base_dir).topic("delivery_cdc"))


def _delivery_inputs(spark, base_dir, dt, keep_quantity=False):
    t = Tables(spark, base_dir)
    return (deliveries.delivery_etl(t.topic("delivery_cdc")),
            deliveries.delivery_line_clean(t.topic("delivery_line_cdc"), keep_quantity),
            Dimensions(t, dt).canteen_org())


def delivery_summary(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT,
                     compare: str = "numeric") -> DataFrame:
    """District delivery headline per business day."""
    return deliveries.delivery_summary(*_delivery_inputs(spark, base_dir, dt), compare=compare)


def delivery_summary_excluding_deleted(spark: SparkSession, base_dir: str,
                                       dt: str = DEFAULT_SNAPSHOT_DT) -> DataFrame:
    """District delivery headline without deliveries later deleted at the source."""
    t = Tables(spark, base_dir)
    headers, lines, org = _delivery_inputs(spark, base_dir, dt)
    return deliveries.delivery_summary(headers, lines, org,
                                       exclude=deliveries.deleted_deliveries(t.topic("delivery_cdc")))


def delivery_by_school(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT) -> DataFrame:
    """Published per-school daily delivery KPIs."""
    return deliveries.delivery_by_school(*_delivery_inputs(spark, base_dir, dt))


def delivery_by_school_original_rules(spark: SparkSession, base_dir: str,
                                       dt: str = DEFAULT_SNAPSHOT_DT) -> DataFrame:
    """Per-school delivery KPIs under the original rules (text quantities, all-short as 0)."""
    return deliveries.delivery_by_school(*_delivery_inputs(spark, base_dir, dt), compare="text",
                                         all_short_as_zero=True)


def delivery_board(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT) -> DataFrame:
    """One JSON board per business day of the published school delivery rows."""
    return deliveries.delivery_board(delivery_by_school(spark, base_dir, dt))


def delivery_shortfall_detail(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT) -> DataFrame:
    """Goods that passed inspection but arrived short, per school and day."""
    return deliveries.delivery_shortfall_detail(*_delivery_inputs(spark, base_dir, dt))


def delivery_line_metrics(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT) -> DataFrame:
    """Earlier line counts: lines of started deliveries and exact-quantity goods."""
    t = Tables(spark, base_dir)
    headers, lines, org = _delivery_inputs(spark, base_dir, dt, keep_quantity=True)
    return deliveries.delivery_line_metrics(headers, lines, org,
                                            deliveries.deleted_deliveries(t.topic("delivery_cdc")))


def supplier_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per supplier: deliveries accepted, lines that passed inspection, and passed lines that fell short."""
    t = Tables(spark, base_dir)
    return deliveries.supplier_quality(state.delivery_state(t.topic("delivery_cdc")),
                                       state.delivery_line_state(t.topic("delivery_line_cdc")))


# ----------------------------------------------------------- writing ETL jobs

def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else run_dir(spark, name)


def store_check_facts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check ETL run: write cleaned normal and abnormal checks, the merged facts by day, and rejects.

    The merged table is built from the two stored tables.  Tables are
    overwritten per business day, so a rerun adds no duplicates.  Returns the
    merged facts as stored.
    """
    out = _out(spark, out_dir, "check_etl")
    t = Tables(spark, base_dir)
    normal, abnormal = _check_topics(t)
    # A topic may have no usable check; its table is then empty.
    facts = checks.merge_check_facts(
        overwrite_days(checks.normal_check_clean(normal), f"{out}/normal_check"),
        overwrite_days(checks.abnormal_check_clean(abnormal, t.enquiry_items()), f"{out}/abnormal_check"))
    stored = overwrite_days(facts, f"{out}/check_fact")
    rejected = quality.rejects("normal_check_cdc", normal).unionByName(quality.rejects("abnormal_check_cdc", abnormal))
    overwrite_days(rejected, f"{out}/rejects", ["topic"])
    return stored


def check_etl(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merged daily check facts of both topics, as stored by the check ETL run."""
    return store_check_facts(spark, base_dir, out_dir).select(*checks.CHECK_ETL_COLUMNS)


def store_delivery_facts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delivery ETL run: write cleaned headers and lines by day, and rejects of both topics; returns the headers."""
    out = _out(spark, out_dir, "delivery_etl")
    t = Tables(spark, base_dir)
    stored = overwrite_days(deliveries.delivery_etl(t.topic("delivery_cdc")), f"{out}/delivery")
    overwrite_days(deliveries.delivery_line_clean(t.topic("delivery_line_cdc")), f"{out}/delivery_line")
    rejected = (quality.rejects("delivery_cdc", t.topic("delivery_cdc"))
                .unionByName(quality.rejects("delivery_line_cdc", t.topic("delivery_line_cdc"))))
    overwrite_days(rejected, f"{out}/rejects", ["topic"])
    return stored


def delivery_etl(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned delivery headers, as stored by the delivery ETL run."""
    return store_delivery_facts(spark, base_dir, out_dir).select(*deliveries.HEADER_COLUMNS, "event_ts", "biz_date",
                                                                 "event_time_local")


# --------------------------------------------------------------- data quality

def cdc_rejects(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine every unusable raw record of all six topics; returns the rejects table."""
    t = Tables(spark, base_dir)
    parts = [quality.rejects(name, t.topic(name)) for name in TOPICS]
    out = union_all(parts)
    path = f"{_out(spark, out_dir, 'cdc_rejects')}/rejects"
    return overwrite_days(out, path, ["topic"]).select(*quality.REJECT_COLUMNS)


def reconciliation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic: stored rows, distinct records and messages, tombstones, damaged values, facts."""
    t = Tables(spark, base_dir)
    return union_all([quality.reconciliation(name, t.topic(name), t.enquiry_items()) for name in TOPICS])


def replay_from_midnight(spark: SparkSession, base_dir: str, as_of: datetime = datetime(2025, 4, 20, 4, 0, 0),
                         days_back: int = 1) -> DataFrame:
    """Raw-check records a job restarted at ``as_of`` (UTC) replays."""
    return quality.replay_from_midnight(Tables(spark, base_dir).topic("normal_check_cdc"), as_of, days_back)


# ------------------------------------------------------------- current state

def _merged_state(spark, log: DataFrame, fields, out_dir, name) -> DataFrame:
    table = KeyedTable(spark, f"{_out(spark, out_dir, name)}/table", "_kid", "offset")
    latest = latest_by_key(log, ["_kid"], ["offset", "partition"], ["_upsert", "offset", "timestamp", *fields])
    return table.merge(latest)


def _state_job(spark, base_dir, topic, columns, out_dir, name) -> DataFrame:
    t = Tables(spark, base_dir)
    fields = TOPIC_FIELDS[topic]
    merged = _merged_state(spark, state.change_log(t.topic(topic), topic), fields, out_dir, name)
    rows = merged.select(*fields, F.col("offset").alias("last_offset"), F.col("timestamp").alias("last_ts"))
    return rows.select(*[expr.alias(n) for n, expr in columns.items()])


def delivery_current_state(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current delivery headers, merged into a keyed table from the change log."""
    c = F.col
    return _state_job(spark, base_dir, "delivery_cdc", {
        "id": c("id"), "catering_id": c("catering_id"), "status": c("status"), "accept_time": c("accept_time"),
        "create_time": c("create_time"), "last_offset": c("last_offset"), "last_ts": c("last_ts")},
        out_dir, "delivery_current_state")


def delivery_line_current_state(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current delivery lines with their latest inspection result."""
    c = F.col
    return _state_job(spark, base_dir, "delivery_line_cdc", {
        "id": c("id"), "distribution_id": c("distribution_id"), "distribution_sku_name": c("distribution_sku_name"),
        "quantity": c("quantity"), "distribution_quantity": c("distribution_quantity"),
        "valid_result": c("valid_result"), "valid_quantity": c("valid_quantity"),
        "last_offset": c("last_offset"), "last_ts": c("last_ts")}, out_dir, "delivery_line_current_state")


def sample_current_state(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current food samples, merged into a keyed table from the change log."""
    c = F.col
    return _state_job(spark, base_dir, "sample_cdc", {
        "id": c("id"), "person_id": c("person_id"), "servings": whole_number(c("servings"), "int"),
        "status": c("status"), "del_flag": c("del_flag"), "start_date": iso_instant(c("start_date")),
        "end_date": iso_instant(c("end_date")), "modify_date": iso_instant(c("modify_date")),
        "last_offset": c("last_offset")}, out_dir, "sample_current_state")


def abnormal_check_review_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest supervisor review (audit code and message) of each abnormal check."""
    return state.abnormal_review_state(Tables(spark, base_dir).topic("abnormal_check_cdc"))


# ------------------------------------------------------------------ messages

def check_csv_messages(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned abnormal checks as quoted CSV lines, appended to a cleaned topic."""
    msgs = messages.abnormal_check_messages(abnormal_check_clean(spark, base_dir))
    path = f"{_out(spark, out_dir, 'check_csv_messages')}/abnormal_check_csv"
    append_messages(msgs.select(F.col("id").alias("key"), "value"), path, batch_id=0)
    return spark.read.parquet(f"{path}/batch=0").select(F.col("key").alias("id"), "value")


def csv_message_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows read back from the cleaned abnormal-check CSV lines."""
    return messages.parse_abnormal_messages(messages.abnormal_check_messages(abnormal_check_clean(spark, base_dir)))


# ---------------------------------------------------------------- dimensions

def _dimension_inputs(t: Tables, dts, district=None):
    return dimension_log.dimension_tables(t.snapshot("school_snapshot", dts), t.snapshot("canteen_snapshot", dts),
                                          t.snapshot("staff_snapshot", dts),
                                          t.snapshot("restaurant_info_snapshot", dts), district)


def dimension_refresh(spark: SparkSession, base_dir: str, as_of: date = date(2025, 4, 29),
                      out_dir: str | None = None, district: str | None = None) -> DataFrame:
    """Daily dimension job: write the four dimensions of ``as_of`` and publish the keyed log."""
    t = Tables(spark, base_dir)
    dims = _dimension_inputs(t, dimension_log.snapshot_dates(as_of, as_of), district)
    out = _out(spark, out_dir, "dimension_refresh")
    current_dt = (as_of - timedelta(days=1)).strftime("%Y%m%d")
    for name, df in dims.items():
        overwrite_days(df.where(F.col("dt") == current_dt), f"{out}/{name}", ["dt"])
    log = dimension_log.dimension_log(dims, as_of, as_of)
    overwrite_days(log, f"{out}/log", ["as_of"])
    return spark.read.parquet(f"{out}/log").where(F.col("as_of") == F.lit(as_of)).select("dim", "key", "value")


def dimension_log_state(spark: SparkSession, base_dir: str, first_as_of: date = date(2025, 4, 2),
                        last_as_of: date = date(2025, 4, 29)) -> DataFrame:
    """Fold the dimension log of every run date in the range into its current state."""
    t = Tables(spark, base_dir)
    dims = _dimension_inputs(t, dimension_log.snapshot_dates(first_as_of, last_as_of))
    return dimension_log.fold_log(dimension_log.dimension_log(dims, first_as_of, last_as_of))


def dimension_history(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      district: str | None = None) -> DataFrame:
    """Validity history of all four dimensions over every stored snapshot, written as a table.

    ``district`` holds for all dates; it defaults to the largest one of the last snapshot.
    """
    t = Tables(spark, base_dir)
    dates = sorted(r["dt"] for r in union_all([t.read(name).select("dt") for name in SNAPSHOTS]).distinct().collect())
    if district is None and dates:
        largest = dimensions.largest_district(t.snapshot("canteen_snapshot", dates[-1])).first()
        district = largest["district"] if largest else None
    dims = _dimension_inputs(t, dates, district)
    if district is None:  # without a district nobody must be checked
        dims["headcount"] = dims["headcount"].where(F.lit(False))
    table = history.validity_history(history.dimension_rows(dims), dates)
    return overwrite_days(table, f"{_out(spark, out_dir, 'dimension_history')}/history", ["dim"]).select(*table.columns)


# ---------------------------------------------------------------- dashboards

def _domain_results(spark, base_dir, dt, district):
    return {
        "summary": {"check": check_summary(spark, base_dir, dt, district),
                    "sample": sample_summary(spark, base_dir, dt),
                    "delivery": delivery_summary(spark, base_dir, dt)},
        "schools": {"check": check_by_school(spark, base_dir, dt, district),
                    "sample": sample_by_school(spark, base_dir, dt),
                    "delivery": delivery_by_school(spark, base_dir, dt)},
    }


def district_daily_dashboard(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT,
                             district: str | None = None) -> DataFrame:
    """One row per day with the check, sample and delivery headlines side by side."""
    s = _domain_results(spark, base_dir, dt, district)["summary"]
    return dashboards.district_daily(s["check"], s["sample"], s["delivery"])


def school_daily_scorecard(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT,
                           district: str | None = None) -> DataFrame:
    """One row per school and day combining its published figures of the three domains."""
    r = _domain_results(spark, base_dir, dt, district)["schools"]
    names = checks.school_name_map(Dimensions(Tables(spark, base_dir), dt).canteen_org())
    return dashboards.school_daily(r["check"], r["sample"], r["delivery"], names)


def summary_json_messages(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT,
                          district: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The JSON message of each domain's published daily summary, written to the summary topic."""
    s = _domain_results(spark, base_dir, dt, district)["summary"]
    msgs = dashboards.summary_messages(s["check"], s["sample"], s["delivery"])
    path = f"{_out(spark, out_dir, 'summary_json_messages')}/summary"
    return overwrite_days(msgs, path, ["domain", "biz_date"]).select("domain", "biz_date", "payload")


BOARD_BUILDERS = {"check": checks.check_board, "sample": samples.sample_board, "delivery": deliveries.delivery_board}


def kpi_backfill(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT, district: str | None = None,
                 out_dir: str | None = None) -> DataFrame:
    """Recompute and store every domain's summaries, school rows and boards for all days.

    Each raw topic is parsed once into a stored fact table partitioned by
    ``biz_date``, and the dimensions are stored once; every output is then
    computed from those tables.  Outputs are partitioned by ``biz_date`` and
    replaced only from the first to the last day of the domain's facts; a day
    among them that no longer has rows becomes empty.  Returns, per domain and day,
    the published school rows and whether a summary row exists, read back
    from the stored tables.
    """
    out = _out(spark, out_dir, "kpi_backfill")
    t = Tables(spark, base_dir)
    dims = Dimensions(t, dt, district)

    # Dimensions are small next to the facts and each is read by several outputs: cache them.
    org, headcount = dims.canteen_org().persist(), dims.headcount().persist()
    school_staff, staff_org = dims.school_headcount().persist(), dims.staff_org().persist()
    normal, abnormal = _check_topics(t)
    spans = {}
    check_facts, spans["check"] = replace_days(checks.check_kpi_facts(normal, abnormal), f"{out}/facts/check")
    sample_facts, spans["sample"] = replace_days(samples.sample_facts(t.topic("sample_cdc")), f"{out}/facts/sample")
    headers, spans["delivery"] = replace_days(deliveries.delivery_etl(t.topic("delivery_cdc")), f"{out}/facts/delivery")
    lines, _ = replace_days(deliveries.delivery_line_clean(t.topic("delivery_line_cdc")), f"{out}/facts/delivery_line")

    results = {
        "check": (checks.check_summary(check_facts, headcount, org),
                  checks.check_by_school(check_facts, org, school_staff)),
        "sample": (samples.sample_summary(sample_facts, staff_org), samples.sample_by_school(sample_facts, staff_org)),
        "delivery": (deliveries.delivery_summary(headers, lines, org),
                     deliveries.delivery_by_school(headers, lines, org)),
    }
    stored_summary, stored_schools = {}, {}
    for domain, (summary, schools) in results.items():
        span = spans[domain]
        stored_summary[domain], _ = replace_days(summary, f"{out}/{domain}/summary", span)
        stored_schools[domain], _ = replace_days(schools, f"{out}/{domain}/by_school", span)
        # The board is built from the stored school rows, not recomputed from the facts.
        replace_days(BOARD_BUILDERS[domain](stored_schools[domain]), f"{out}/{domain}/board", span)
    for df in (org, headcount, school_staff, staff_org):
        df.unpersist()
    return dashboards.backfill_counts(stored_summary, stored_schools)


# ------------------------------------------------------------ restatements

def school_change_feed(spark: SparkSession, base_dir: str, cut: datetime = datetime(2025, 4, 15),
                       dt: str = DEFAULT_SNAPSHOT_DT, district: str | None = None) -> DataFrame:
    """School check rows that changed since the version published from records before ``cut``."""
    t = Tables(spark, base_dir)
    normal, abnormal = _check_topics(t)
    dims = Dimensions(t, dt, district)
    org, staff = dims.canteen_org(), dims.school_headcount()
    before = F.col("timestamp") < utc_instant(cut)
    old = checks.check_by_school(checks.check_kpi_facts(normal.where(before), abnormal.where(before)), org, staff)
    new = checks.check_by_school(checks.check_kpi_facts(normal, abnormal), org, staff)
    return rows_not_in(new, old)


def check_restatement_on_dim_refresh(spark: SparkSession, base_dir: str, old_dt: str = "20250414",
                                     new_dt: str = DEFAULT_SNAPSHOT_DT) -> DataFrame:
    """Published school check rows that change when dimensions move from ``old_dt`` to ``new_dt``."""
    t = Tables(spark, base_dir)
    facts = checks.check_kpi_facts(*_check_topics(t))
    versions = []
    for snap in (old_dt, new_dt):
        dims = Dimensions(t, snap)
        versions.append(checks.check_by_school(facts, dims.canteen_org(), dims.school_headcount()))
    return restatement(versions[0], versions[1])


def union_all(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ----------------------------------------------------------------- streaming

def _stream_sources(t: Tables, topics) -> dict[str, str]:
    return {topic: t.path(topic) for topic in topics}


def _kpi_stream(spark, base_dir, domain, dt, lateness_hours, work_dir, trigger_interval, columns):
    from canteenwatch.streaming import kpi_stream
    t = Tables(spark, base_dir)
    work = _out(spark, work_dir, f"{domain.name}_kpi_stream")
    publisher = kpi_stream.run_kpi_stream(spark, domain, _stream_sources(t, domain.topics), Dimensions(t, dt),
                                          work, lateness_hours, trigger_interval)
    return publisher.final_school_rows().select(*columns)


CHECK_ROW_COLUMNS = ["biz_date", "id", "schId", "staffNum", "checkNum", "noPassNum", "execRate", "passRate"]
SAMPLE_ROW_COLUMNS = ["biz_date", "schId", "schName", "sampleNum", "getCnt", "standardRate"]
DELIVERY_ROW_COLUMNS = ["biz_date", "schId", "schName", "executeRate", "qualifiedRate", "notStandardRate"]
SCORECARD_COLUMNS = ["biz_date", "school_id", "school_name", "checkNum", "execRate", "passRate", "getCnt", "standardRate",
                     "executeRate", "qualifiedRate", "notStandardRate"]


def check_kpi_stream(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT,
                     lateness_hours: float = 48.0, work_dir: str | None = None,
                     trigger_interval: str | None = None) -> DataFrame:
    """Streaming check KPIs over both check topics; returns the last published school rows."""
    from canteenwatch.streaming.kpi_stream import CHECKS
    return _kpi_stream(spark, base_dir, CHECKS, dt, lateness_hours, work_dir, trigger_interval, CHECK_ROW_COLUMNS)


def check_kpi_stream_short_lateness(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT,
                                    work_dir: str | None = None) -> DataFrame:
    """Streaming check KPIs with a 3-second lateness: facts of closed days are dropped."""
    return check_kpi_stream(spark, base_dir, dt, 3.0 / 3600.0, work_dir)


def sample_kpi_stream(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT,
                      lateness_hours: float = 48.0, work_dir: str | None = None,
                      trigger_interval: str | None = None) -> DataFrame:
    """Streaming food-sample KPIs; returns the last published school rows."""
    from canteenwatch.streaming.kpi_stream import SAMPLES
    return _kpi_stream(spark, base_dir, SAMPLES, dt, lateness_hours, work_dir, trigger_interval, SAMPLE_ROW_COLUMNS)


def delivery_kpi_stream(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT,
                        lateness_hours: float = 48.0, work_dir: str | None = None,
                        trigger_interval: str | None = None) -> DataFrame:
    """Streaming delivery KPIs over header and line topics; returns the last published school rows."""
    from canteenwatch.streaming.kpi_stream import DELIVERIES
    return _kpi_stream(spark, base_dir, DELIVERIES, dt, lateness_hours, work_dir, trigger_interval,
                       DELIVERY_ROW_COLUMNS)


def fact_ingest_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                       lateness_hours: float = 1.0e6, trigger_interval: str | None = None) -> DataFrame:
    """Streaming ingest of all six topics; returns stored facts per topic and business day."""
    from canteenwatch.streaming.ingest import VERSIONS, run_ingest
    t = Tables(spark, base_dir)
    work = _out(spark, work_dir, "fact_ingest_stream")
    job = run_ingest(spark, _stream_sources(t, list(VERSIONS)), work, lateness_hours, trigger_interval)
    return job.fact_counts()


def stream_late_rows_report(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                            lateness_seconds: float = 3.0) -> DataFrame:
    """Every check and sample record that the KPI streams drop as late, with the batch that read it."""
    from canteenwatch.streaming.late_rows import USABLE, run_late_rows
    work = _out(spark, work_dir, "stream_late_rows_report")
    return run_late_rows(spark, _stream_sources(Tables(spark, base_dir), list(USABLE)), work,
                         lateness_seconds).late_rows()


def board_refresh_history(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT,
                          work_dir: str | None = None) -> DataFrame:
    """Every board version the streaming check job published: one per changed day and batch."""
    from canteenwatch.streaming import kpi_stream
    t = Tables(spark, base_dir)
    work = _out(spark, work_dir, "board_refresh_history")
    publisher = kpi_stream.run_kpi_stream(spark, kpi_stream.CHECKS, _stream_sources(t, kpi_stream.CHECKS.topics),
                                          Dimensions(t, dt), work, 48.0)
    return publisher.board_versions()


def dashboard_message_stream(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT,
                             lateness_hours: float = 48.0, work_dir: str | None = None,
                             trigger_interval: str | None = None,
                             sources: dict[str, str | DataFrame] | None = None) -> DataFrame:
    """Publish all three domains' figures as JSON messages; returns the last message of each that still stands.

    ``sources`` may name other folders or streaming DataFrames for the topics.
    """
    from canteenwatch.streaming import kpi_stream
    t = Tables(spark, base_dir)
    work = _out(spark, work_dir, "dashboard_message_stream")
    standing = []
    for domain in (kpi_stream.CHECKS, kpi_stream.SAMPLES, kpi_stream.DELIVERIES):
        publisher = kpi_stream.run_kpi_stream(
            spark, domain, _stream_sources(t, domain.topics) | (sources or {}), Dimensions(t, dt),
            f"{work}/{domain.name}", lateness_hours, trigger_interval, messages=True)
        standing.append(publisher.standing_messages())
    return union_all(standing)


def scorecard_stream_live_dimensions(spark: SparkSession, base_dir: str, lateness_hours: float = 48.0,
                                     district: str | None = None, work_dir: str | None = None) -> DataFrame:
    """School scorecard from streams, every day under the snapshot of the day before it."""
    from canteenwatch.streaming import scorecard
    t = Tables(spark, base_dir)
    publisher = scorecard.run_scorecard_stream(spark, _stream_sources(t, scorecard.DOMAINS), t,
                                               _out(spark, work_dir, "scorecard_stream"), lateness_hours, district)
    return publisher.scorecard().select(*SCORECARD_COLUMNS)


def early_partial_results(spark: SparkSession, base_dir: str, dt: str = DEFAULT_SNAPSHOT_DT,
                          work_dir: str | None = None, interval: str = "3 seconds", slices: int = 2) -> DataFrame:
    """Replay all fact topics in arrival order and publish what is known of each day every ``interval``.

    The topics are dealt into ``slices`` parts by record time, so days that are open at
    a cut have partial results first. Returns every result: ``domain, biz_date,
    school_id`` (empty for the district), ``batch, payload``.
    """
    from canteenwatch.streaming import early
    from canteenwatch.streaming.kpi_stream import record_stream
    t = Tables(spark, base_dir)
    work = _out(spark, work_dir, "early_partial_results")
    published = []
    for domain in early.DOMAINS:
        sources = {}
        for topic in domain.topics:
            folder = f"{work}/replayed/{topic}"
            sources[topic] = record_stream(spark, folder, write_slices(t.topic(topic), folder, slices))
        results, query = early.start_early_results(spark, domain, sources, Dimensions(t, dt), f"{work}/{domain.name}",
                                                   interval)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        published.append(results.versions())
    return union_all(published)
