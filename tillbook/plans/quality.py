"""The data-quality issue log and reports on the distribution and revenue impact of issues."""

from pyspark.sql import DataFrame, SparkSession

from tillbook import labels, schemas
from tillbook.functions import measures as m
from tillbook.functions.columns import to_sql_literals
from tillbook.functions.measures import count_lines_where, summarize
from tillbook.functions.money import (
    cast_decimals_to_double,
    cents,
    difference,
    zero_if_null,
)
from tillbook.operators.ranking import TOP_N, order_by_metric
from tillbook.plans.cleaning import (
    clean_transactions,
    collapse_duplicates,
    read_flagged_report,
    read_report_lines,
)


def explode_issues(transactions: DataFrame) -> DataFrame:
    """Emit one row per true quality flag in a single scan, adding ``issue_type`` and ``issue_description``."""
    stack_args = ", ".join(
        f"{issue.flag}, {to_sql_literals(issue.type, issue.description)}"
        for issue in labels.ISSUES
    )
    stack_expr = f"stack({len(labels.ISSUES)}, {stack_args}) AS (_raised, issue_type, issue_description)"
    return transactions.selectExpr("*", stack_expr).filter("_raised").drop("_raised")


def build_issue_log(transactions: DataFrame) -> DataFrame:
    """Build the unsorted issue log, preserving source file columns when present."""
    source_file_columns = [
        column for column in schemas.FILE_KEY if column in transactions.columns
    ]
    return explode_issues(transactions).select(*schemas.ISSUE_LOG, *source_file_columns)


def ordered_issue_log(transactions: DataFrame) -> DataFrame:
    """Build the issue log sorted for output by row ID, then issue type."""
    return build_issue_log(transactions).orderBy("raw_row_id", "issue_type")


def issues_by_type(issues: DataFrame) -> DataFrame:
    """Count issue records by type, most frequent first."""
    return order_by_metric(
        summarize(issues, "issue_type", issue_count=m.LINE_COUNT),
        "issue_count",
        "issue_type",
    )


def issues_by_invoice(issues: DataFrame, top: int = TOP_N) -> DataFrame:
    """Return the invoices with the most issue records."""
    report = summarize(issues, "invoice_no", issue_records=m.LINE_COUNT)
    return order_by_metric(report, "issue_records", "invoice_no").limit(top)


def missing_customers_by_country(
    transactions: DataFrame, top: int = TOP_N
) -> DataFrame:
    """Return the countries with the most lines missing a customer ID."""
    missing_customer_lines = transactions.filter("is_missing_customer_id")
    report = summarize(
        missing_customer_lines, "country", missing_customer_rows=m.LINE_COUNT
    )
    return order_by_metric(report, "missing_customer_rows", "country").limit(top)


def duplicate_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate line counts and sales by the duplicate flag."""
    flag_column = "is_duplicate_row"
    report = summarize(
        transactions,
        flag_column,
        row_count=m.LINE_COUNT,
        completed_sales_amount=cents(m.COMPLETED_SALES),
    )
    return order_by_metric(report, "row_count", flag_column)


def price_issue_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate line counts and signed revenue by the zero-or-negative price flag."""
    flag_column = "is_zero_or_negative_unit_price"
    report = summarize(
        transactions,
        flag_column,
        row_count=m.LINE_COUNT,
        raw_line_revenue=cents(m.TOTAL_REVENUE),
    )
    return order_by_metric(report, "row_count", flag_column)


def data_issues_by_month(transactions: DataFrame) -> DataFrame:
    """Count data-issue lines per month, highest count first. Undated lines are grouped under a null month."""
    month_column = "invoice_year_month"
    report = summarize(
        transactions.filter(m.IS_DATA_ISSUE), month_column, data_issue_rows=m.LINE_COUNT
    )
    return order_by_metric(report, "data_issue_rows", month_column)


def duplicate_impact_by_month(collapsed_lines: DataFrame) -> DataFrame:
    """Compare monthly sales before and after deduplication, given the output of ``collapse_duplicates``."""
    reported_sales = zero_if_null(m.COMPLETED_SALES)
    deduplicated_sales = zero_if_null(
        f"sum(quantity * unit_price) FILTER (WHERE {m.IS_COMPLETED})"
    )
    return summarize(
        collapsed_lines,
        "invoice_year_month",
        flagged_rows=count_lines_where("is_duplicate_row"),
        surplus_rows="sum(line_count - 1)",
        reported_sales=cents(reported_sales),
        deduplicated_sales=cents(deduplicated_sales),
        inflation_amount=cents(difference(reported_sales, deduplicated_sales)),
    )


def issue_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per flagged data-quality issue, with the affected transaction line."""
    return build_issue_log(clean_transactions(spark, data_dir))


def data_quality_issue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report issue counts by issue type."""
    report = read_flagged_report(
        spark, data_dir, lambda lines: issues_by_type(explode_issues(lines))
    )
    return order_by_metric(report, "issue_count", "issue_type")


def top_issue_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten invoices with the most issue records."""
    report = read_flagged_report(
        spark, data_dir, lambda lines: issues_by_invoice(explode_issues(lines))
    )
    return order_by_metric(report, "issue_records", "invoice_no")


def missing_customer_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten countries with the most lines missing a customer ID."""
    return missing_customers_by_country(read_report_lines(spark, data_dir))


def duplicate_row_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line counts and sales for duplicate and non-duplicate rows."""
    report = read_flagged_report(spark, data_dir, duplicate_totals)
    return cast_decimals_to_double(
        order_by_metric(report, "row_count", "is_duplicate_row")
    )


def unit_price_issue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line counts and signed revenue for valid and invalid unit prices."""
    return cast_decimals_to_double(
        price_issue_totals(read_report_lines(spark, data_dir))
    )


def monthly_data_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of data-issue lines per month."""
    return data_issues_by_month(read_report_lines(spark, data_dir))


def duplicate_sales_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate rows inflate each month's line count and sales."""

    def compute_duplicate_impact(lines: DataFrame) -> DataFrame:
        return duplicate_impact_by_month(
            lines if "line_count" in lines.columns else collapse_duplicates(lines)
        )

    return cast_decimals_to_double(
        read_flagged_report(spark, data_dir, compute_duplicate_impact)
    )
