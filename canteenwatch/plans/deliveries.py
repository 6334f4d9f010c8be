"""Goods deliveries: cleaning, acceptance and inspection KPIs.

Headers (deliveries) and lines (goods) are separate topics.  Event time is
the broker's record time.  A delivery is started with status '2' or '3' and
accepted with '3'.  Over the lines of accepted deliveries, three counts are
of distinct goods names (not lines): inspected, passed (a line with
``valid_result`` '1') and full (a passed line whose received quantity is at
least the sent quantity).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canteenwatch.functions.numbers import pct, quantity
from canteenwatch.functions.time import business_date, local_text
from canteenwatch.operators.board import collect_board
from canteenwatch.sources.cdc import parse_changes, upserts

HEADER_COLUMNS = ["id", "catering_id", "status", "accept_time", "create_time"]
LINE_COLUMNS = ["id", "distribution_id", "distribution_sku_name", "valid_result", "valid_quantity",
                "distribution_quantity"]


def stamped_updates(changes: DataFrame, columns) -> DataFrame:
    """Updates with their record time, business day and local time text; repeated records stay."""
    kept = upserts(changes, ["u"])
    ts = F.col("timestamp")
    return kept.select(*[F.col(f"after.{c}").alias(c) for c in columns], ts.alias("event_ts"),
                       business_date(ts).alias("biz_date"), local_text(ts).alias("event_time_local"))


def delivery_etl(records: DataFrame) -> DataFrame:
    """Distinct header updates stamped with record time, business day and local time text."""
    return stamped_updates(parse_changes(records, "delivery_cdc"), HEADER_COLUMNS).distinct()


def delivery_line_clean(records: DataFrame, keep_quantity: bool = False) -> DataFrame:
    """Distinct line updates (inspection results) stamped like headers."""
    cols = LINE_COLUMNS + (["quantity"] if keep_quantity else [])
    return stamped_updates(parse_changes(records, "delivery_line_cdc"), cols).distinct()


def deleted_deliveries(records: DataFrame) -> DataFrame:
    """Delivery ids removed at the source, with the first delete's record time."""
    deletes = (parse_changes(records, "delivery_cdc", with_before=True)
               .where((F.col("op") == "d") & F.col("before").isNotNull()))
    return (deletes.where(F.col("before.id").isNotNull())
            .groupBy(F.col("before.id").alias("id")).agg(F.min("timestamp").alias("deleted_ts")))


def numeric_full() -> Column:
    """Received at least what was sent, as decimal numbers; unparseable is never full."""
    return F.coalesce(quantity(F.col("valid_quantity")) >= quantity(F.col("distribution_quantity")), F.lit(False))


def text_full() -> Column:
    """Received text at least sent text, compared by code point; a null side is never full."""
    return F.coalesce(F.col("valid_quantity") >= F.col("distribution_quantity"), F.lit(False))


def _scoped_headers(headers: DataFrame, org: DataFrame) -> DataFrame:
    mapped = org.where(F.col("organ_no").isNotNull()).select(F.col("restaurant_id").alias("catering_id"), "organ_no")
    return headers.select("id", "catering_id", "status", "biz_date").join(mapped, "catering_id")


def _goods_flags(lines: DataFrame, full: Column) -> DataFrame:
    """Per (day, delivery, goods name): inspected, passed, full, and the largest shortfall."""
    passed = F.col("valid_result") == "1"
    short = (quantity(F.col("distribution_quantity")) - quantity(F.col("valid_quantity")))
    return (lines.where(F.col("distribution_sku_name").isNotNull())
            .groupBy("biz_date", "distribution_id", "distribution_sku_name")
            .agg(F.max(passed).alias("passed"), F.max(passed & full).alias("full"),
                 F.max(F.when(passed, short)).alias("shortfall")))


def goods_by_group(headers: DataFrame, lines: DataFrame, org: DataFrame, keys, full: Column,
                   exclude: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Header counts and per-goods flags for ``keys`` (``biz_date`` and optionally ``organ_no``).

    Returns ``(header_counts, goods)``: ``started``/``accepted`` per keys, and
    one row per (keys, goods name) with ``passed``, ``full``, ``shortfall``.
    """
    scoped = _scoped_headers(headers, org)
    if exclude is not None:
        scoped = scoped.join(exclude.select("id"), "id", "left_anti")
    keys = list(keys)
    per_delivery = (scoped.groupBy(*keys, "id")
                    .agg(F.max(F.col("status").isin("2", "3")).alias("started"),
                         F.max(F.col("status") == "3").alias("accepted")))
    header_counts = per_delivery.groupBy(*keys).agg(
        F.sum(F.col("started").cast("bigint")).alias("started"),
        F.sum(F.col("accepted").cast("bigint")).alias("accepted"))
    accepted = (per_delivery.where("accepted")
                .select(*keys, F.col("id").alias("distribution_id")))
    goods = (_goods_flags(lines, full).join(accepted, ["biz_date", "distribution_id"])
             .groupBy(*keys, "distribution_sku_name")
             .agg(F.max("passed").alias("passed"), F.max("full").alias("full"),
                  F.max("shortfall").alias("shortfall")))
    return header_counts, goods


def _rates(header_counts: DataFrame, goods: DataFrame, keys, all_short_as_zero: bool) -> DataFrame:
    goods_counts = goods.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("inspected"),
        F.sum(F.col("passed").cast("bigint")).alias("passed"),
        F.sum(F.col("full").cast("bigint")).alias("full"))
    out = header_counts.join(goods_counts, list(keys), "left").fillna(0, ["inspected", "passed", "full"])
    return rates(out, keys, all_short_as_zero)


def rates(counts: DataFrame, keys, all_short_as_zero: bool = False) -> DataFrame:
    """The rates of each of ``keys`` from deliveries ``started`` and ``accepted`` and goods ``inspected``, ``passed``, ``full``."""
    short_rate = F.coalesce(pct(F.col("passed") - F.col("full"), F.col("passed")), F.lit(0.0))
    if all_short_as_zero:
        short_rate = F.when(F.col("full") == 0, F.lit(0.0)).otherwise(short_rate)
    return counts.select(*keys, "started",
                      F.coalesce(pct(F.col("accepted"), F.col("started")), F.lit(0.0)).alias("executeRate"),
                      F.coalesce(pct(F.col("passed"), F.col("inspected")), F.lit(0.0)).alias("qualifiedRate"),
                      short_rate.alias("notStandardRate"))


RATE_COLUMNS = ["executeRate", "qualifiedRate", "notStandardRate"]


def is_plausible() -> Column:
    """Whether every rate lies between 0 and 100."""
    ok = F.lit(True)
    for c in RATE_COLUMNS:
        ok = ok & F.col(c).between(0, 100)
    return ok


def delivery_summary(headers: DataFrame, lines: DataFrame, org: DataFrame, compare: str = "numeric",
                     exclude: DataFrame | None = None) -> DataFrame:
    """District delivery headline per day: ``biz_date, executeRate, qualifiedRate, notStandardRate``."""
    full = numeric_full() if compare == "numeric" else text_full()
    header_counts, goods = goods_by_group(headers, lines, org, ["biz_date"], full, exclude)
    return _rates(header_counts, goods, ["biz_date"], False).where(is_plausible()).select("biz_date", *RATE_COLUMNS)


def school_name_map(org: DataFrame) -> DataFrame:
    return org.where(F.col("organ_no").isNotNull()).groupBy("organ_no").agg(F.max("organ_name").alias("schName"))


def delivery_by_school(headers: DataFrame, lines: DataFrame, org: DataFrame, compare: str = "numeric",
                       all_short_as_zero: bool = False) -> DataFrame:
    """Published per-school rows for schools that started deliveries that day.

    ``compare='text'`` and ``all_short_as_zero=True`` give the original
    rules: quantities compared as text, and a school whose passed goods all
    fell short shown as 0 instead of 100.
    """
    full = numeric_full() if compare == "numeric" else text_full()
    header_counts, goods = goods_by_group(headers, lines, org, ["biz_date", "organ_no"], full)
    rows = (_rates(header_counts, goods, ["biz_date", "organ_no"], all_short_as_zero)
            .where((F.col("started") > 0) & is_plausible())
            .join(school_name_map(org), "organ_no", "left"))
    return rows.select("biz_date", F.col("organ_no").alias("schId"), "schName", *RATE_COLUMNS)


BOARD_FIELDS = ["schId", "schName", "executeRate", "qualifiedRate", "notStandardRate"]


def delivery_board(school_rows: DataFrame) -> DataFrame:
    """One JSON array per day of the published school rows, ascending by school id."""
    return collect_board(school_rows, "biz_date", "schId", {f: F.col(f) for f in BOARD_FIELDS})


def delivery_shortfall_detail(headers: DataFrame, lines: DataFrame, org: DataFrame) -> DataFrame:
    """Goods that passed but arrived short, per school and day, with the largest shortfall."""
    _, goods = goods_by_group(headers, lines, org, ["biz_date", "organ_no"], numeric_full())
    return (goods.where(F.col("passed") & ~F.col("full"))
            .select("biz_date", "organ_no", "distribution_sku_name",
                    F.col("shortfall").try_cast(T.DecimalType(18, 2)).alias("shortfall")))


def delivery_line_metrics(headers: DataFrame, lines_with_quantity: DataFrame, org: DataFrame,
                          deleted: DataFrame) -> DataFrame:
    """Earlier line counts per day: lines of started deliveries at listed canteens, and
    goods names whose recorded quantity text equals the received quantity text."""
    live = headers.join(deleted.select("id"), "id", "left_anti")
    known = org.select(F.col("restaurant_id").alias("catering_id"), "organ_no")
    scoped = live.select("id", "catering_id", "status", "biz_date").join(known, "catering_id")
    started = (scoped.where(F.col("status").isin("2", "3"))
               .select("biz_date", F.col("id").alias("distribution_id")).distinct())
    accepted = (scoped.where((F.col("status") == "3") & F.col("organ_no").isNotNull())
                .select("biz_date", F.col("id").alias("distribution_id")).distinct())
    lines = lines_with_quantity
    total = (lines.join(started, ["biz_date", "distribution_id"])
             .groupBy("biz_date").agg(F.countDistinct("id").alias("total_lines")))
    exact = (lines.where((F.col("valid_result") == "1") & (F.col("quantity") == F.col("valid_quantity")))
             .join(accepted, ["biz_date", "distribution_id"])
             .groupBy("biz_date").agg(F.countDistinct("distribution_sku_name").alias("exact_names")))
    days = live.select("biz_date").distinct()
    return (days.join(total, "biz_date", "left").join(exact, "biz_date", "left")
            .select("biz_date", F.coalesce("total_lines", F.lit(0)).alias("total_lines"),
                    F.coalesce("exact_names", F.lit(0)).alias("exact_names")))


def supplier_quality(current_deliveries: DataFrame, current_lines: DataFrame) -> DataFrame:
    """Per supplier: deliveries started and accepted, and how the goods lines of accepted ones did.

    A passed line is short when it arrived with less than was sent, or with a quantity
    that is no number. Lines are added up per delivery before they meet the suppliers.
    """
    passed = F.col("valid_result") == "1"
    per_delivery = current_lines.groupBy(F.col("distribution_id").alias("id")).agg(
        F.count_if(F.col("valid_result") != "").alias("inspected"), F.count_if(passed).alias("passed"),
        F.count_if(passed & ~numeric_full()).alias("short"))
    accepted = F.col("status") == "3"
    lines = [F.coalesce(F.sum(F.when(accepted, F.col(c))), F.lit(0)).alias(c) for c in ("inspected", "passed", "short")]
    counts = current_deliveries.join(per_delivery, "id", "left").groupBy("supplier_name").agg(
        F.count_if(F.col("status").isin("2", "3")).alias("started"), F.count_if(accepted).alias("accepted"), *lines)
    rates = {"executeRate": ("accepted", "started"), "qualifiedRate": ("passed", "inspected"),
             "notStandardRate": ("short", "passed")}
    return counts.where("started > 0").select("*", *[
        F.coalesce(pct(F.col(n), F.col(d)), F.lit(0.0)).alias(name) for name, (n, d) in rates.items()])
