"""SQL (DuckDB dialect) stating what some jobs return, for testing.

The SQL reads the stored tables registered as views under their own names,
with the default snapshot date and district.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Job name -> SQL file beside the plan code.
EXPECTED_SQL_FILES = {
    "dim_headcount": "canteen_headcount.sql",
    "sample_summary": "sample_daily_summary.sql",
    "delivery_summary": "delivery_daily_summary.sql",
    "check_summary": "check_daily_summary.sql",
    "check_by_school": "check_daily_by_school.sql",
    "sample_by_school": "sample_daily_by_school.sql",
    "delivery_by_school": "delivery_daily_by_school.sql",
    "delivery_by_school_original_rules": "delivery_daily_by_school_original_rules.sql",
    "normal_check_clean": "normal_check_rows.sql",
    "sample_facts": "collected_sample_rows.sql",
    "delivery_line_clean": "delivery_line_rows.sql",
    "symptom_labels": "symptom_label_text.sql",
    "dim_canteen_school": "named_canteen_schools.sql",
    "dim_canteen_org": "canteen_schools.sql",
    "dim_staff_org": "staff_schools.sql",
    "school_headcount": "school_staff_to_check.sql",
    "deleted_deliveries": "removed_deliveries.sql",
    "sample_label_facts": "verified_label_rows.sql",
    "distinct_dishes": "daily_dishes.sql",
    "staff_daily_check_status": "staff_check_status.sql",
    "never_passed_staff": "staff_never_passed.sql",
    "replay_from_midnight": "replayed_check_records.sql",
    "delivery_etl": "delivery_header_rows.sql",
    "delivery_current_state": "current_delivery_headers.sql",
    "delivery_line_current_state": "current_delivery_lines.sql",
    "abnormal_check_review_state": "current_check_reviews.sql",
    "sample_current_state": "current_samples.sql",
    "cdc_rejects": "rejected_records.sql",
    "sample_retention_detail": "sample_retention.sql",
    "late_fact_report": "checks_after_close.sql",
    "unchecked_staff": "staff_without_check.sql",
    "delivery_shortfall_detail": "passed_short_goods.sql",
    "check_summary_since_start": "check_span_summary.sql",
    "reconciliation_counts": "topic_reconciliation.sql",
    "delivery_summary_excluding_deleted": "delivery_daily_summary_without_deleted.sql",
    "delivery_line_metrics": "delivery_line_counts.sql",
    "sample_summary_window": "sample_daily_summary_window.sql",
    "sample_summary_latest_state": "sample_daily_summary_latest.sql",
}

# Shared pieces substituted into ``{name}`` placeholders.
_PIECES = {"check_daily_facts": "check_daily_facts.sql", "canteen_headcount": "canteen_headcount.sql",
           "verified_label_rows": "verified_label_rows.sql", "normal_check_rows": "normal_check_rows.sql",
           "abnormal_check_rows": "abnormal_check_rows.sql", "collected_sample_rows": "collected_sample_rows.sql",
           "delivery_header_rows": "delivery_header_rows.sql", "delivery_line_rows": "delivery_line_rows.sql",
           "removed_deliveries": "removed_deliveries.sql"}


def _read(file_name: str) -> str:
    return (_HERE / file_name).read_text(encoding="utf-8")


def expected_sql(name: str) -> str:
    text = _read(EXPECTED_SQL_FILES[name])
    for piece, file_name in _PIECES.items():
        body = "\n".join(line for line in _read(file_name).splitlines() if not line.startswith("--"))
        text = text.replace("{" + piece + "}", body)
    return text
