"""Current state of a source table rebuilt from its change log.

Per row key (the message key ``{"id": ...}``), records apply in offset
order: an insert, update or snapshot read with a row image sets the row; a
delete or a tombstone removes it; damaged values are ignored.  The last
effective record per key decides, found with a partial-aggregating
``max(struct(offset, ...))`` rather than a sort of each key's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canteenwatch.functions.numbers import whole_number
from canteenwatch.functions.time import iso_instant
from canteenwatch.operators.latest import latest_by_key
from canteenwatch.sources.cdc import TOPIC_FIELDS, key_id, parse_changes


def change_log(records: DataFrame, topic: str) -> DataFrame:
    """Effective changes: ``_kid, _upsert, offset, partition, timestamp`` and the row fields."""
    changes = parse_changes(records, topic)
    upsert = F.col("op").isin("c", "u", "r") & F.col("after").isNotNull()
    delete = (F.col("op") == "d") | F.col("tombstone")
    fields = TOPIC_FIELDS[topic]
    return (changes.where(upsert | delete)
            .select(key_id(F.col("key")).alias("_kid"), upsert.alias("_upsert"), "partition", "offset",
                    "timestamp", *[F.col(f"after.{f}").alias(f) for f in fields]))


def current_rows(log: DataFrame, fields) -> DataFrame:
    """Rows present after applying the log: the row fields plus ``last_offset`` and ``last_ts``."""
    payload = ["_upsert", "offset", "timestamp", *fields]
    latest = latest_by_key(log, ["_kid"], ["offset", "partition"], payload)
    return (latest.where(F.col("_upsert"))
            .select(*fields, F.col("offset").alias("last_offset"), F.col("timestamp").alias("last_ts")))


def current_state(records: DataFrame, topic: str, columns: dict[str, Column] | None = None) -> DataFrame:
    """Current rows of ``topic``; ``columns`` maps output names to expressions over the row fields."""
    fields = TOPIC_FIELDS[topic]
    rows = current_rows(change_log(records, topic), fields)
    if columns is None:
        return rows
    return rows.select(*[expr.alias(name) for name, expr in columns.items()])


def delivery_state(records: DataFrame) -> DataFrame:
    c = F.col
    return current_state(records, "delivery_cdc", {
        "id": c("id"), "catering_id": c("catering_id"), "status": c("status"), "accept_time": c("accept_time"),
        "create_time": c("create_time"), "supplier_name": c("supplier_name"), "last_offset": c("last_offset"),
        "last_ts": c("last_ts")})


def delivery_line_state(records: DataFrame) -> DataFrame:
    c = F.col
    return current_state(records, "delivery_line_cdc", {
        "id": c("id"), "distribution_id": c("distribution_id"), "distribution_sku_name": c("distribution_sku_name"),
        "quantity": c("quantity"), "distribution_quantity": c("distribution_quantity"),
        "valid_result": c("valid_result"), "valid_quantity": c("valid_quantity"),
        "last_offset": c("last_offset"), "last_ts": c("last_ts")})


def sample_state(records: DataFrame) -> DataFrame:
    c = F.col
    return current_state(records, "sample_cdc", {
        "id": c("id"), "person_id": c("person_id"), "servings": whole_number(c("servings"), "int"),
        "status": c("status"), "del_flag": c("del_flag"), "start_date": iso_instant(c("start_date")),
        "end_date": iso_instant(c("end_date")), "modify_date": iso_instant(c("modify_date")),
        "last_offset": c("last_offset")})


def abnormal_review_state(records: DataFrame) -> DataFrame:
    c = F.col
    return current_state(records, "abnormal_check_cdc", {
        "id": c("id"), "catering_id": c("catering_id"), "safeter_id": c("safeter_id"), "audit": c("audit"),
        "audit_message": c("audit_message"), "last_offset": c("last_offset"), "last_ts": c("last_ts")})
