"""Reference SQL (DuckDB dialect) stating what some jobs return, for testing them.

Each ``sql/<name>.sql`` file computes one job's result directly from the stored
tables, registered as views under their own names, with plain filtered counts,
joins and windows. Tests run it in DuckDB and compare with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

SUITE_FILES = (
    "vehicle_suite_report",
    "spare_part_suite_report",
    "service_order_suite_report",
    "service_order_item_suite_report",
    "sales_order_suite_report",
    "warranty_claim_suite_report",
)


def read_sql(name: str) -> str:
    """Text of ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def all_suites_sql() -> str:
    """The six suite reports as one query."""
    return "\nUNION ALL\n".join(f"SELECT * FROM ({read_sql(n)})" for n in SUITE_FILES)


# Job name -> reference SQL file.
REFERENCE_SQL = {
    "validate_vehicles": "vehicle_suite_report",
    "validate_spare_parts": "spare_part_suite_report",
    "validate_service_orders": "service_order_suite_report",
    "validate_service_order_items": "service_order_item_suite_report",
    "validate_sales_orders": "sales_order_suite_report",
    "validate_warranty_claims": "warranty_claim_suite_report",
    "check_gate": "gate_verdicts",
    "check_custom_sql": "custom_day_check_report",
    "daily_quality_report": "daily_check_counts",
    "missing_days": "missing_business_days",
    "late_arrivals": "load_lag_days",
    "duplicate_keys_by_day": "rows_against_keys_by_day",
    "dedupe_latest_version": "latest_service_orders",
    "check_unique_keys": "repeated_keys",
    "check_foreign_keys": "orphan_references",
    "check_copied_columns": "copied_column_mismatches",
    "check_arithmetic_rules": "arithmetic_rule_counts",
    "check_conditional_rules": "conditional_rule_counts",
    "check_id_formats": "id_format_counts",
    "enum_value_profile": "enum_value_counts",
    "dealer_daily_service_summary": "dealer_day_service_totals",
    "parts_consumption": "monthly_part_usage",
    "technician_utilization": "technician_hours",
    "warranty_claim_summary": "claim_outcomes",
    "sales_summary": "monthly_sales",
    "warranty_eligibility": "warranty_term_judgement",
    "vehicle_service_history": "vehicle_visit_history",
    "repeat_repairs": "comeback_repairs",
    "odometer_rollbacks": "odometer_drops",
    "top_parts_per_dealer": "dealer_top_parts",
    "leasing_company_share": "leasing_shares",
    "open_orders_aging": "open_order_ages",
    "sale_to_service_retention": "dealer_retention",
    "warranty_orders_without_claim": "unclaimed_warranty_orders",
    "dealer_attribute_conflicts": "dealer_attribute_conflicts",
    "order_item_reconciliation": "order_item_totals",
    "frequent_parts": "heavy_hitter_parts",
    "parts_fitted_together": "fitted_part_pairs",
    "claim_rate_by_age": "claims_by_vehicle_age",
    "daily_volume_anomalies": "unusual_daily_volumes",
    "dealer_master": "dealers_from_copies",
    "row_count": "table_row_counts",
    "sql_query": "orders_per_status",
}
