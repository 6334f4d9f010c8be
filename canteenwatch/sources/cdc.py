"""Parsing of change-data-capture records.

Every raw topic row is one broker message: ``key``, ``value`` (a JSON change
event with ``op``, ``before`` and ``after``), ``partition``, ``offset`` and
``timestamp``.  Row fields are read as text whatever their JSON type, so a
bare ``1`` and a quoted ``"1"`` are the same value; typing happens later with
``try_cast`` so that dirty values become nulls instead of failures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Row fields of each topic's ``before``/``after`` images.
TOPIC_FIELDS = {
    "normal_check_cdc": ["id", "catering_id", "safeter_id", "device_no", "sign_time",
                         "sign_type", "temperature", "face", "create_time"],
    "abnormal_check_cdc": ["id", "catering_id", "safeter_id", "device_no", "sign_time",
                           "type", "temperature", "fhand", "bhand", "description",
                           "audit", "audit_message", "fhand_info", "bhand_info",
                           "enquiry_item"],
    "sample_cdc": ["id", "catering_id", "person_id", "food_name", "servings", "status",
                   "del_flag", "start_date", "end_date", "create_date", "modify_date"],
    "sample_label_cdc": ["id", "catering_id", "sample_id", "food_id", "status",
                         "create_date"],
    "delivery_cdc": ["id", "catering_id", "supplier_name", "status", "accept_time",
                     "create_time", "remark"],
    "delivery_line_cdc": ["id", "distribution_id", "distribution_sku_name", "unit",
                          "quantity", "distribution_quantity", "valid_result",
                          "valid_quantity"],
}

RECORD_COLUMNS = ["partition", "offset", "timestamp", "key", "value"]


def row_schema(fields) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


def envelope_schema(fields, with_before: bool = True) -> T.StructType:
    row = row_schema(fields)
    parts = [T.StructField("op", T.StringType())]
    if with_before:
        parts.append(T.StructField("before", row))
    parts.append(T.StructField("after", row))
    return T.StructType(parts)


def key_id(key: Column) -> Column:
    """Row id carried in the message key ``{"id": ...}``."""
    return F.from_json(key, T.StructType([T.StructField("id", T.StringType())]))["id"]


def _is_text_op(op: Column, value: Column) -> Column:
    """Whether ``op`` was text in the JSON ``value``.

    Numbers, flags and nested values are read as text too; only where an op looks
    like one of them is the value parsed again, with its types.
    """
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(value), "$.op", "variant"))
    doubtful = op.rlike(r"^([-0-9{\[]|(true|false)$)")
    return F.when(op.isNull(), False).when(doubtful, F.coalesce(kind == "STRING", F.lit(False))).otherwise(True)


def parse_changes(records: DataFrame, topic: str, with_before: bool = False) -> DataFrame:
    """Decode each record's value into ``op``, ``after`` (and ``before`` when asked).

    Adds ``op``, ``after``, ``tombstone`` (null value) and ``malformed`` (a
    value that is not a JSON object with a text ``op``); a damaged value
    parses to a struct of nulls, so a missing ``op`` marks it.  ``before``
    is parsed only with ``with_before``, since only deletes need it.

    Each value is parsed exactly once.  The parsed envelope comes out of a
    one-element ``inline`` generator: without it, the optimizer pushes every
    filter on ``op`` or a row field below the projection and substitutes the
    ``from_json`` call into each filter and column, parsing the same JSON
    several times per record (measured 1.9x slower on a million records).
    """
    env = F.from_json(F.col("value"), envelope_schema(TOPIC_FIELDS[topic], with_before))
    parsed = records.select(*RECORD_COLUMNS, F.inline(F.array(F.struct(env.alias("_env")))))
    before = [F.col("_env.before").alias("before")] if with_before else []
    return parsed.select(*RECORD_COLUMNS,
                         F.col("_env.op").alias("op"),
                         *before,
                         F.col("_env.after").alias("after"),
                         F.col("value").isNull().alias("tombstone"),
                         (F.col("value").isNotNull() & ~_is_text_op(F.col("_env.op"), F.col("value"))).alias("malformed"))


def is_upsert(ops) -> Column:
    """Whether a parsed change has one of ``ops`` and a row image in ``after``."""
    return F.col("op").isin(list(ops)) & F.col("after").isNotNull()


def upserts(changes: DataFrame, ops) -> DataFrame:
    """Changes with one of ``ops`` and a row image in ``after``."""
    return changes.where(is_upsert(ops))
