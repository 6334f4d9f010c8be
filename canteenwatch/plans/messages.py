"""Cleaned checks as positional CSV messages, and reading such messages back.

Cleaned topics carry one CSV line per fact.  Fields are quoted only when
they hold a comma, a double quote or a line break, with inner quotes
doubled; an empty text is written as ``""`` so it stays distinct from a null
(an empty field).  Nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canteenwatch.functions.text import csv_line, parse_csv_line

ABNORMAL_MESSAGE_SCHEMA = (
    "id string, catering_id string, safeter_id string, device_no string, sign_ms bigint, type string, "
    "temperature string, hand_photo string, description string, hand_info string, enquiry_item string, "
    "audit string, audit_message string")

_FIELDS = ["id", "catering_id", "safeter_id", "device_no", "sign_ms", "type", "temperature", "hand_photo",
           "description", "hand_info", "enquiry_item", "audit", "audit_message"]


def abnormal_check_messages(clean: DataFrame) -> DataFrame:
    """``id, value``: one CSV line of 13 fields per cleaned abnormal check."""
    with_ms = clean.withColumn("sign_ms", F.unix_millis(F.col("event_ts")))
    return with_ms.select("id", csv_line([F.col(f) for f in _FIELDS]).alias("value"))


def parse_abnormal_messages(messages: DataFrame) -> DataFrame:
    """Typed rows from the CSV lines of ``abnormal_check_messages``."""
    return messages.select(parse_csv_line(F.col("value"), ABNORMAL_MESSAGE_SCHEMA).alias("r")).select("r.*")
