"""Executive, monthly and data-quality KPIs, and the cleaning summary."""

from pyspark.sql import DataFrame, SparkSession

from tillbook import labels, schemas
from tillbook.functions import measures as m
from tillbook.functions.columns import derive, to_aliased_columns
from tillbook.functions.measures import count_lines_where, summarize
from tillbook.functions.money import (
    cast_decimals_to_double,
    cents,
    zero_if_null,
    percent,
    ratio,
)
from tillbook.operators.metrics import unpivot_metrics
from tillbook.operators.totals import grand_totals
from tillbook.plans.cleaning import (
    read_flagged_report,
    read_report_lines,
    with_boolean_flags,
)
from tillbook.sources.tables import read_table

_MISSING_CUSTOMERS = count_lines_where(m.LACKS_CUSTOMER)
_DUPLICATES = count_lines_where("is_duplicate_row")
_ISSUE_RECORDS = m.raised_flags(*(issue.flag for issue in labels.ISSUES))
_BOOKED_SALES = cents(zero_if_null(m.COMPLETED_SALES))
_BOOKED_CANCELLED = cents(zero_if_null(m.CANCELLED_AMOUNT))


def _headline_measures(
    sales_expr: str, cancelled_expr: str, net_sales_expr: str
) -> dict[str, str]:
    return {
        "total_transaction_lines": m.LINE_COUNT,
        "completed_transaction_lines": count_lines_where(m.IS_COMPLETED),
        "cancelled_return_lines": count_lines_where(m.IS_CANCELLED),
        "data_issue_lines": count_lines_where(m.IS_DATA_ISSUE),
        "completed_invoice_count": m.COMPLETED_INVOICE_COUNT,
        "total_completed_sales_amount": sales_expr,
        "total_cancelled_amount": cancelled_expr,
        "net_sales_after_cancellations": cents(net_sales_expr),
        "average_order_value": ratio(sales_expr, m.COMPLETED_INVOICE_COUNT),
        "average_completed_line_value": ratio(
            sales_expr, count_lines_where(m.IS_COMPLETED)
        ),
        "cancellation_amount_rate_percent": percent(
            cancelled_expr, f"{sales_expr} + {cancelled_expr}"
        ),
        "unique_product_count": m.PRODUCT_COUNT,
        "known_customer_count": m.KNOWN_CUSTOMER_COUNT,
        "country_count": m.COUNTRY_COUNT,
        "missing_customer_id_rows": _MISSING_CUSTOMERS,
        "missing_customer_id_rate_percent": percent(_MISSING_CUSTOMERS, m.LINE_COUNT),
        "duplicate_rows": _DUPLICATES,
        "duplicate_row_rate_percent": percent(_DUPLICATES, m.LINE_COUNT),
    }


# The executive report rounds net sales once and returns null when there are no values to sum.
EXECUTIVE_MEASURES = _headline_measures(
    cents(m.COMPLETED_SALES), cents(m.CANCELLED_AMOUNT), m.NET_SALES
)

# The audit derives net sales from the two rounded totals, as a reader of the report would.
AUDIT_MEASURES = _headline_measures(
    _BOOKED_SALES, _BOOKED_CANCELLED, f"{_BOOKED_SALES} - {_BOOKED_CANCELLED}"
)

_NON_CORE_MEASURES = (
    "average_completed_line_value",
    "unique_product_count",
    "known_customer_count",
    "country_count",
)
CORE_MEASURES = {
    name: zero_if_null(expr)
    for name, expr in AUDIT_MEASURES.items()
    if name not in _NON_CORE_MEASURES
}

QUALITY_MEASURES = {
    "total_transaction_lines": m.LINE_COUNT,
    "missing_customer_id_rows": count_lines_where("is_missing_customer_id"),
    "missing_customer_id_rate_percent": percent(
        count_lines_where("is_missing_customer_id"), m.LINE_COUNT
    ),
    "duplicate_rows": _DUPLICATES,
    "duplicate_row_rate_percent": percent(_DUPLICATES, m.LINE_COUNT),
    "zero_or_negative_unit_price_rows": count_lines_where(
        "is_zero_or_negative_unit_price"
    ),
    "missing_description_rows": count_lines_where("is_missing_description"),
    "data_issue_rows": count_lines_where(m.IS_DATA_ISSUE),
    "data_quality_issue_records": _ISSUE_RECORDS,
}

CLEANING_MEASURES = {
    "raw_rows": m.LINE_COUNT,
    "cleaned_transaction_rows": m.LINE_COUNT,
    "total_columns_cleaned": str(len(schemas.TRANSACTIONS)),
    "completed_rows": count_lines_where(m.IS_COMPLETED),
    "cancelled_return_rows": count_lines_where(m.IS_CANCELLED),
    "data_issue_rows": count_lines_where(m.IS_DATA_ISSUE),
    "missing_customer_id_rows": _MISSING_CUSTOMERS,
    "missing_description_rows": count_lines_where("is_missing_description"),
    "duplicate_rows": _DUPLICATES,
    "zero_or_negative_unit_price_rows": count_lines_where(
        "is_zero_or_negative_unit_price"
    ),
    "unique_invoice_count": m.INVOICE_COUNT,
    "unique_product_count": m.PRODUCT_COUNT,
    "known_customer_count": m.KNOWN_CUSTOMER_COUNT,
    "country_count": m.COUNTRY_COUNT,
    "data_quality_issue_records": _ISSUE_RECORDS,
    "total_completed_sales_amount": _BOOKED_SALES,
    "total_cancelled_amount": _BOOKED_CANCELLED,
}


def order_measures(invoices: str) -> dict[str, str]:
    """Return sales, cancellation and average order value measures, given an invoice count expression."""
    return {
        "completed_sales_amount": cents(m.COMPLETED_SALES),
        "cancelled_amount": cents(m.CANCELLED_AMOUNT),
        "net_sales_after_cancellations": cents(m.NET_SALES),
        "average_order_value": ratio(m.COMPLETED_SALES, invoices),
    }


def _select_measures(
    measures: dict[str, str], names: tuple[str, ...]
) -> dict[str, str]:
    return {name: measures[name] for name in names or measures}


def core_kpis(transactions: DataFrame, *names: str) -> DataFrame:
    """Compute the named core KPIs (all 14 by default) as a single row without nulls.

    Accepts any cleaned table. The full set needs only ``invoice_no``, ``transaction_status``,
    ``customer_id``, ``is_duplicate_row`` and the two amount columns; a single KPI needs only
    the columns it references.
    """
    return summarize(
        with_boolean_flags(transactions), **_select_measures(CORE_MEASURES, names)
    )


def executive_kpis(transactions: DataFrame, *names: str) -> DataFrame:
    """Compute the named executive KPIs (all 18 by default) as a single row."""
    return grand_totals(transactions, **_select_measures(EXECUTIVE_MEASURES, names))


def quality_kpis(transactions: DataFrame, *names: str) -> DataFrame:
    """Compute the named data-quality KPIs (all nine by default) as a single row."""
    return summarize(transactions, **_select_measures(QUALITY_MEASURES, names))


def monthly_kpis(
    transactions: DataFrame, invoices: str = m.COMPLETED_INVOICE_COUNT
) -> DataFrame:
    """Compute eight KPIs per invoice month, unsorted. Undated lines are grouped under a null month."""
    return summarize(
        transactions,
        "invoice_year_month",
        total_transaction_lines=m.LINE_COUNT,
        completed_transaction_lines=count_lines_where(m.IS_COMPLETED),
        completed_invoice_count=invoices,
        **order_measures(invoices),
        data_issue_rows=count_lines_where(m.IS_DATA_ISSUE),
    )


def cleaning_metrics(transactions: DataFrame, **counted: DataFrame) -> DataFrame:
    """Summarize a cleaning run as 17 ``(metric, value)`` rows.

    Each entry in ``counted`` overrides a metric with that DataFrame's row count. For example,
    pass the raw input as ``raw_rows`` to detect dropped rows.
    """
    row_counts = {
        name: table.selectExpr("count(*)").scalar() for name, table in counted.items()
    }
    return unpivot_metrics(
        grand_totals(transactions, **CLEANING_MEASURES).withColumns(row_counts)
    )


def month_country_cube(transactions: DataFrame) -> DataFrame:
    """Compute KPIs by month and country, by month, by country and overall, labeled by ``grain``.

    Four grouping sets with two distinct counts expand every input row twelvefold, so lines are
    pre-aggregated to roughly one row per invoice.
    """
    dimensions = ("invoice_year_month", "country")
    invoice_totals = summarize(
        derive(transactions, invoice_no=m.COMPLETED_INVOICE),
        *dimensions,
        "invoice_no",
        "customer_id",
        line_count=m.LINE_COUNT,
        completed_sales_amount=m.COMPLETED_SALES,
        cancelled_amount=m.CANCELLED_AMOUNT,
    )
    measures = {
        "transaction_lines": m.LINE_COUNT,
        "missing_customer_id_rows": _MISSING_CUSTOMERS,
        "completed_invoice_count": "count(DISTINCT invoice_no)",
        "known_customer_count": m.KNOWN_CUSTOMER_COUNT,
        **order_measures("count(DISTINCT invoice_no)"),
    }
    grain_expr = "array('month_country', 'month', 'country', 'total')[CAST(grouping_id() AS int)]"
    cube = invoice_totals.cube(*dimensions).agg(
        *to_aliased_columns(grain=grain_expr, **measures)
    )
    return cube.select("grain", *dimensions, *measures)


def kpi_core_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 14 core KPIs for the archived transactions, without re-cleaning them."""
    return cast_decimals_to_double(
        core_kpis(read_table(spark, data_dir, "archive_transactions"))
    )


def executive_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 18 executive sales, cancellation and data-quality KPIs over all lines."""
    return cast_decimals_to_double(read_flagged_report(spark, data_dir, executive_kpis))


def data_quality_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data-quality KPIs as a single row."""
    return cast_decimals_to_double(read_flagged_report(spark, data_dir, quality_kpis))


def monthly_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, cancellations, orders and data issues per invoice month, with the null month first."""
    report = monthly_kpis(read_report_lines(spark, data_dir))
    return cast_decimals_to_double(report.orderBy("invoice_year_month"))


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cleaning summary as a dry run, without writing any output."""
    return cast_decimals_to_double(
        read_flagged_report(spark, data_dir, cleaning_metrics)
    )


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dashboard KPIs by month and country, with exact subtotals and a grand total."""
    return cast_decimals_to_double(
        month_country_cube(read_report_lines(spark, data_dir))
    )
