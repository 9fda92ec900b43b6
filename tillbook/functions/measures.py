"""Predicates and aggregate expressions shared by all reports.

Reports accept both individual lines and pre-aggregated rows. In a pre-aggregated row,
``line_count`` is the number of source lines and the amount columns hold their totals.
"""

from pyspark.sql import DataFrame

from tillbook import labels
from tillbook.functions.columns import derive, to_aliased_columns
from tillbook.functions.money import difference

IS_COMPLETED = f"transaction_status = '{labels.COMPLETED}'"
IS_CANCELLED = f"transaction_status = '{labels.CANCELLED}'"
IS_DATA_ISSUE = f"transaction_status = '{labels.DATA_ISSUE}'"
HAS_CUSTOMER = f"customer_id != '{labels.UNKNOWN_CUSTOMER}'"
LACKS_CUSTOMER = f"customer_id = '{labels.UNKNOWN_CUSTOMER}'"
IS_LATE = "received_at > invoice_date + INTERVAL 48 HOURS"

COMPLETED_INVOICE = f"if({IS_COMPLETED}, invoice_no, NULL)"
KNOWN_CUSTOMER = f"if({HAS_CUSTOMER}, customer_id, NULL)"

TOTAL_REVENUE = "sum(line_revenue)"
COMPLETED_SALES = "sum(completed_sales_amount)"
CANCELLED_AMOUNT = "sum(cancelled_amount)"
NET_SALES = difference(COMPLETED_SALES, CANCELLED_AMOUNT)
INVOICE_COUNT = "count(DISTINCT invoice_no)"
COMPLETED_INVOICE_COUNT = f"count(DISTINCT {COMPLETED_INVOICE})"
KNOWN_CUSTOMER_COUNT = f"count(DISTINCT {KNOWN_CUSTOMER})"
PRODUCT_COUNT = "count(DISTINCT stock_code)"
COUNTRY_COUNT = "count(DISTINCT country)"
LINE_COUNT = "coalesce(sum(line_count), 0)"


def count_lines_where(condition: str) -> str:
    """Count the lines that match the condition."""
    return f"coalesce(sum(if({condition}, line_count, 0)), 0)"


def raised_flags(*flags: str) -> str:
    """Count the true values in the given flag columns across all lines."""
    flags_per_line = " + ".join(f"CAST({flag} AS int)" for flag in flags)
    return f"coalesce(sum(line_count * ({flags_per_line})), 0)"


def most_frequent(expr: str) -> str:
    """Return the non-empty value with the highest line count, breaking ties by lowest value.

    Expects one row per value in each group. Pre-aggregating limits the aggregation state to one
    candidate per group, whereas ``mode`` would hold all of a group's distinct values in memory.
    """
    candidate = f"named_struct('rank', -line_count, 'value', {expr})"
    return f"min(if({expr} != '', {candidate}, NULL)).value"


def summarize(lines: DataFrame, /, *group_cols: str, **measures: str) -> DataFrame:
    """Aggregate by ``group_cols``, or globally if none are given, with one column per measure."""
    if "line_count" not in lines.columns:
        lines = derive(lines, line_count="1L")
    return lines.groupBy(*group_cols).agg(*to_aliased_columns(**measures))


def pre_aggregate(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Pre-aggregate lines for any report that uses only ``group_cols`` as dimensions."""
    return summarize(
        lines,
        *group_cols,
        line_count=LINE_COUNT,
        line_revenue=TOTAL_REVENUE,
        completed_sales_amount=COMPLETED_SALES,
        cancelled_amount=CANCELLED_AMOUNT,
    )
