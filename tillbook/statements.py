"""Reference SQL for the queries, stored in ``sql/`` next to their Spark implementations.

The statements target DuckDB and favor clarity over scalability. Tests compare the Spark results
against them. A ``-- uses: a, b`` line declares dependencies on other statements.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

# Jobs are named after their action, while statements are named after their result set.
_STATEMENTS_BY_JOB = {
    "inspect_raw_job": "raw_column_profile",
    "clean_data_job": "cleaning_summary",
    "csv_round_trip": "clean_transactions",
    "partitioned_layout": "month_extents",
    "export_reports_job": "report_sizes",
    "materialize_reports_job": "evidence_figures",
    "investigate_tickets_job": "ticket_evidence",
    "create_tickets_job": "filled_tickets",
    "cleaned_data_review_job": "cleaned_data_review",
    "kpi_review_job": "kpi_findings",
    "dashboard_series_job": "dashboard_series",
    "incremental_load": "loaded_lines",
    "merge_line_corrections": "corrected_lines",
    "customer_master_upsert": "merged_customers",
    "product_master_upsert": "merged_products",
    "stream_clean_lines": "streamed_lines",
    "stream_monthly_kpis": "monthly_kpi_summary",
    "stream_duplicate_groups": "duplicate_groups",
    "stream_hourly_monitor": "hourly_totals",
    "stream_customer_master": "customer_master",
}


def has_statement(name: str) -> bool:
    """Return whether reference SQL exists for the given statement or job name."""
    return _STATEMENTS_BY_JOB.get(name, name) in _SQL_FILES


def _collect_with_dependencies(
    name: str, sql_by_name: dict[str, str]
) -> dict[str, str]:
    """Add the statement and its transitive dependencies to ``sql_by_name``, dependencies first."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    for dependencies in re.findall(r"^-- uses: (.+)", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            _collect_with_dependencies(dependency, sql_by_name)
    sql_by_name.setdefault(name, sql)
    return sql_by_name


def build_statement(name: str) -> str:
    """Build one query over the input tables for a statement or job, with dependencies as CTEs."""
    name = _STATEMENTS_BY_JOB.get(name, name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _collect_with_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
