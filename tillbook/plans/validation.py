"""The validation suite: 17 rules and 33 reconciliations over six cleaned data sets.

Every check is an aggregate expression over one data set, so the suite needs only a few scans of
the transactions regardless of the number of checks.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tillbook import schemas
from tillbook.functions.columns import derive, to_aliased_columns, to_sql_literals
from tillbook.functions.measures import IS_CANCELLED, IS_COMPLETED
from tillbook.functions.money import cents
from tillbook.operators.joins import union_all
from tillbook.operators.metrics import compare_metrics, unpivot_metrics
from tillbook.operators.totals import grand_totals
from tillbook.plans.checks import AMOUNT_CHECKS, FLAG_CHECKS, count_unknown_statuses
from tillbook.plans.cleaning import with_boolean_flags
from tillbook.plans.kpis import AUDIT_MEASURES
from tillbook.plans.reconciliation import (
    ISSUE_LOG_MEASURES,
    SUMMARY_MEASURES,
    normalize_published_metrics,
)
from tillbook.sources.foreign_csv import UNREADABLE_CELLS_COLUMN
from tillbook.sources.scratch import materialize

CRITICAL, MAJOR = "critical", "major"
TRANSACTIONS = "transactions"
ISSUES = "data_quality_issues"

# Reports to reconcile, keyed by check name prefix.
REPORTS = {"summary": "cleaning_summary", "kpi": "executive_kpi_summary"}
DATA_SETS = (TRANSACTIONS, "products", "customers", ISSUES, *REPORTS.values())


@dataclass(frozen=True)
class Check:
    """A metric to compare with its expected value: 0 for a rule, otherwise the published value.

    ``actual`` is an aggregate over ``data_set``, a constant if there is no data set, or None if
    the check is skipped. ``kinds`` breaks down a rule's violation count by violation type.
    """

    name: str
    severity: str
    notes: str
    actual: str | None
    data_set: str | None = TRANSACTIONS
    is_rule: bool = True
    kinds: Mapping[str, str] = field(default_factory=dict)


def _build_rule_check(
    name: str,
    severity: str,
    notes: str,
    data_set: str | None = TRANSACTIONS,
    /,
    **kinds: str,
) -> Check:
    return Check(
        name, severity, notes, " + ".join(kinds.values()) or "0", data_set, kinds=kinds
    )


def _build_violation_count_expr(
    rule: str, column: str | None = None, among: str = "true"
) -> str:
    row_checks = (*AMOUNT_CHECKS, *FLAG_CHECKS)
    [check] = (
        check
        for check in row_checks
        if check.rule == rule and column in (None, check.column)
    )
    return f"count_if({among} AND {check.fails})"


def _build_row_check(name: str, severity: str, notes: str) -> Check:
    return _build_rule_check(
        name, severity, notes, violations=_build_violation_count_expr(name)
    )


def _build_status_check(
    name: str, notes: str, kind: str, status_predicate: str
) -> Check:
    status_count_expr = _build_violation_count_expr(name, among=status_predicate)
    other_count_expr = _build_violation_count_expr(
        name, among=f"({status_predicate}) IS NOT TRUE"
    )
    return _build_rule_check(
        name, CRITICAL, notes, **{kind: status_count_expr, "other": other_count_expr}
    )


def _build_duplicate_count_expr(key: str) -> str:
    return f"(count(*) - count(DISTINCT {key}) - least(count_if({key} IS NULL), 1))"


def _build_unique_key_check(name: str, data_set: str, key: str) -> Check:
    return _build_rule_check(
        name,
        MAJOR,
        f"Repeats of a {key}.",
        data_set,
        violations=_build_duplicate_count_expr(key),
    )


# This rule aggregates the output of ``count_unknown_statuses``, which also provides its details.
_STATUS_DOMAIN_CHECK = Check(
    "status_domain",
    CRITICAL,
    "Statuses outside the allowed three.",
    "count(transaction_status)",
)
_AMOUNT_METRICS = ("completed_sales_amount", "cancelled_amount")

RULE_CHECKS = (
    _STATUS_DOMAIN_CHECK,
    _build_rule_check(
        "row_id",
        CRITICAL,
        "Rows without an id, plus repeats of an id.",
        nulls="count_if(raw_row_id IS NULL)",
        duplicates=_build_duplicate_count_expr("raw_row_id"),
    ),
    _build_row_check(
        "line_revenue", CRITICAL, "Rows whose revenue is not quantity times price."
    ),
    _build_status_check(
        "completed_amount",
        "Rows whose sales go against their status.",
        "completed",
        IS_COMPLETED,
    ),
    _build_status_check(
        "cancelled_amount",
        "Rows whose credit is against their status.",
        "cancelled",
        IS_CANCELLED,
    ),
    _build_rule_check(
        "non_negative",
        CRITICAL,
        "Sales and cancelled amounts below zero.",
        **{
            column: _build_violation_count_expr("non_negative", column)
            for column in _AMOUNT_METRICS
        },
    ),
    _build_row_check(
        "customer_flag", CRITICAL, "Rows whose missing-customer flag is wrong."
    ),
    _build_row_check(
        "description_flag", MAJOR, "Rows whose missing-description flag is wrong."
    ),
    _build_unique_key_check("product_keys", "products", "stock_code"),
    _build_unique_key_check("customer_keys", "customers", "customer_id"),
)

RECONCILIATION_CHECKS = tuple(
    Check(
        f"{prefix}:{metric}",
        MAJOR,
        "Published against recomputed.",
        expr,
        data_set,
        False,
    )
    for prefix, data_set, measures in (
        ("summary", TRANSACTIONS, SUMMARY_MEASURES),
        ("summary", ISSUES, ISSUE_LOG_MEASURES),
        ("kpi", TRANSACTIONS, AUDIT_MEASURES),
    )
    for metric, expr in measures.items()
)

_SAMPLE_SKIP_REASON = "Published figures cannot be compared with a sample."
# Data sets loaded from CSV get this additional check, which is reported only if it fails.
_READABLE_CHECK_PREFIX = "readable:"
# The notes list only the most frequent unknown statuses. The failure details list all of them.
_MAX_STATUSES_IN_NOTES = 20


class AuditResult(NamedTuple):
    """Check results, and failure details as ``(validation_name, severity, detail, value, notes)``."""

    results: DataFrame
    failure_details: DataFrame


def _skip_if_not_applicable(
    check: Check, df: DataFrame, sampled: Collection[str]
) -> Check:
    required_columns = schemas.TRANSACTIONS.keys() & re.findall(r"\w+", check.actual)
    if missing_columns := sorted(required_columns.difference(df.columns)):
        return replace(
            check,
            actual=None,
            notes=f"Needs missing columns: {', '.join(missing_columns)}.",
        )
    if not check.is_rule and check.data_set in sampled:
        return replace(check, actual=None, notes=_SAMPLE_SKIP_REASON)
    return check


def select_checks(
    tables: Mapping[str, DataFrame], sampled: Collection[str] = ()
) -> list[Check]:
    """Return the applicable checks, or only the presence checks if any data set is missing."""
    presence_checks = [
        _build_rule_check(
            f"present:{name}",
            CRITICAL,
            "Absence.",
            None,
            violations=f"{name not in tables:d}",
        )
        for name in DATA_SETS
    ]
    if any(name not in tables for name in DATA_SETS):
        return presence_checks
    missing_columns = [
        name
        for name in schemas.TRANSACTIONS
        if name not in tables[TRANSACTIONS].columns
    ]
    schema_check = _build_rule_check(
        "schema",
        CRITICAL,
        "Missing columns.",
        None,
        **dict.fromkeys(missing_columns, "1"),
    )
    error_count_expr = f"coalesce(sum(size({UNREADABLE_CELLS_COLUMN})), 0)"
    parse_checks = [
        _build_rule_check(
            _READABLE_CHECK_PREFIX + name,
            CRITICAL,
            "Unreadable cells.",
            name,
            violations=error_count_expr,
        )
        for name in DATA_SETS
        if UNREADABLE_CELLS_COLUMN in tables[name].columns
    ]
    if TRANSACTIONS in sampled:
        candidate_checks, skipped_checks = RULE_CHECKS, [
            Check(name, MAJOR, _SAMPLE_SKIP_REASON, None) for name in REPORTS
        ]
    else:
        candidate_checks, skipped_checks = RULE_CHECKS + RECONCILIATION_CHECKS, []
    resolved_checks = [
        _skip_if_not_applicable(check, tables[check.data_set], sampled)
        for check in candidate_checks
    ]
    return [
        *presence_checks,
        schema_check,
        *parse_checks,
        *resolved_checks,
        *skipped_checks,
    ]


def _get_scan_group(check: Check) -> str:
    """Return the key that groups checks into a shared scan.

    Multiple distinct counts in one aggregation expand its input rows, so plain sums run separately.
    A unique key rule shuffles one entry per row, so it gets its own scan of just the key column.
    """
    if "DISTINCT" not in check.actual and check != _STATUS_DOMAIN_CHECK:
        return "sums"
    return check.name if check.is_rule else "distinct counts"


def _compute_actual_metrics(
    spark: SparkSession, tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Compute ``(metric, detail, value)`` for each check (null detail) and each violation type."""
    measures_by_scan = defaultdict(dict)
    for check in checks:
        if check.actual is not None:
            detail_exprs = {
                f"{check.name}/{kind}": expr for kind, expr in check.kinds.items()
            }
            measures_by_scan[check.data_set, _get_scan_group(check)] |= {
                check.name: check.actual,
                **detail_exprs,
            }
    metric_dfs = []
    for (data_set, scan_group), measures in measures_by_scan.items():
        if data_set is None:
            source_df = spark.range(0, 1, numPartitions=1)
        elif scan_group == _STATUS_DOMAIN_CHECK.name:
            source_df = count_unknown_statuses(tables[data_set])
            metric_dfs.append(
                source_df.selectExpr(
                    f"'{scan_group}/' || transaction_status AS metric",
                    "row_count AS value",
                )
            )
        else:
            source_df = with_boolean_flags(tables[data_set])
        metric_dfs.append(unpivot_metrics(grand_totals(source_df, **measures)))
    split_expr = "split(metric, '/', 2)"
    return derive(
        union_all(*metric_dfs),
        metric=f"{split_expr}[0]",
        detail=f"get({split_expr}, 1)",
    )


def _match_published_precision(
    actual_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Round-trip recomputed metrics through double if their published report uses doubles."""
    double_predicates = [
        f"startswith(metric, '{prefix}:')"
        for prefix, report in REPORTS.items()
        if report in tables and "double" in dict(tables[report].dtypes).values()
    ]
    rounded_expr = cents("CAST(value AS double)")
    return derive(
        actual_df,
        value=f"if({' OR '.join(double_predicates) or False}, {rounded_expr}, value)",
    )


def _format_details(details_df: DataFrame) -> DataFrame:
    """Concatenate each check's details into one string, returning ``(metric, found)``."""
    is_status = col("metric") == _STATUS_DOMAIN_CHECK.name
    top_statuses_df = (
        details_df.filter(is_status)
        .orderBy(desc("value"), "detail")
        .limit(_MAX_STATUSES_IN_NOTES)
    )
    entry_expr = "detail || ': ' || CAST(value AS bigint)"
    grouped_details = union_all(details_df.filter(~is_status), top_statuses_df).groupBy(
        "metric"
    )
    return grouped_details.agg(
        *to_aliased_columns(
            found=f"array_join(sort_array(collect_list({entry_expr})), ', ')"
        )
    )


def run_audit(
    spark: SparkSession, tables: Mapping[str, DataFrame], sampled: Collection[str] = ()
) -> AuditResult:
    """Run the suite and return one ``PASS``, ``FAIL`` or ``SKIP`` result per check, in order.

    ``tables`` holds the available ``DATA_SETS``, and ``sampled`` names those that are only
    samples. The notes of a failed check list its violations or the size of the difference.
    """
    checks = select_checks(tables, sampled)
    values_sql = ", ".join(
        f"({index}, {to_sql_literals(check.name, check.severity, check.notes)}, {check.is_rule})"
        for index, check in enumerate(checks)
    )
    suite_df = spark.sql(
        f"VALUES {values_sql} AS suite(place, metric, severity, notes, is_rule)"
    )
    published_dfs = [
        derive(
            normalize_published_metrics(tables[report], report),
            metric=f"concat('{prefix}:', metric)",
        )
        for prefix, report in REPORTS.items()
        if report in tables
    ]
    expected_df = union_all(
        suite_df.filter("is_rule").selectExpr("metric", "0 AS value"),
        *(derive(report_df, value=cents("value")) for report_df in published_dfs),
    )
    actual_df = materialize(_compute_actual_metrics(spark, tables, checks))
    comparison_df = compare_metrics(
        expected_df,
        _match_published_precision(actual_df.filter("detail IS NULL"), tables),
    )
    outcomes_df = derive(
        suite_df.join(comparison_df, "metric", "left"), validation_name="metric"
    )
    violations_df = actual_df.filter("detail IS NOT NULL AND value > 0")

    failure_message_expr = """CASE
        WHEN is_rule THEN 'Found ' || found
        WHEN difference IS NOT NULL THEN 'They differ by ' || difference
        ELSE 'One of them is missing'
    END"""
    results_df = (
        outcomes_df.join(_format_details(violations_df), "metric", "left")
        .filter(
            f"status = 'FAIL' OR NOT startswith(metric, '{_READABLE_CHECK_PREFIX}')"
        )
        .orderBy("place")
        .selectExpr(
            *("validation_name", "coalesce(status, 'SKIP') AS status", "severity"),
            *("expected", "actual"),
            f"if(status = 'FAIL', notes || ' ' || {failure_message_expr} || '.', notes) AS notes",
        )
    )
    failed_df = outcomes_df.filter("status = 'FAIL'")
    details_df = union_all(
        failed_df.join(violations_df, "metric"),
        derive(
            failed_df.filter("NOT is_rule"),
            detail="'difference'",
            value=cents("difference"),
        ),
    )
    return AuditResult(
        results_df,
        details_df.select("validation_name", "severity", "detail", "value", "notes"),
    )


def run_checks(
    spark: SparkSession, tables: Mapping[str, DataFrame], sampled: Collection[str] = ()
) -> DataFrame:
    """Return the results of ``run_audit`` without the failure details."""
    return run_audit(spark, tables, sampled).results


def count_outcomes(results_df: DataFrame) -> DataFrame:
    """Count checks by status and severity."""
    counts_df = results_df.groupBy("status", "severity").agg(
        *to_aliased_columns(validation_count="count(*)")
    )
    return counts_df.orderBy("status", "severity")
