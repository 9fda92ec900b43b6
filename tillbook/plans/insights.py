"""Reporting summaries: table profiles, headline findings and chart series."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillbook.functions import measures as m
from tillbook.functions.columns import derive, to_aliased_columns, to_sql_literals
from tillbook.functions.measures import count_lines_where, summarize
from tillbook.functions.money import cents, difference, zero_if_null, percent
from tillbook.operators.joins import attach_scalar_columns, union_all
from tillbook.operators.metrics import unpivot_metrics
from tillbook.operators.ranking import order_by_metric
from tillbook.plans.cleaning import with_boolean_flags

# Maximum number of product description characters that fit in a chart axis label.
LABEL_WIDTH = 35

# Maps each peak-month finding to the monthly KPI it is ranked by.
_PEAK_METRICS = {
    "Highest completed sales month": "completed_sales_amount",
    "Highest cancellation amount month": "cancelled_amount",
    "Highest data issue row month": "data_issue_rows",
}

_REVIEW_TOTALS = {
    "revenue/completed_sales_amount": cents(zero_if_null(m.COMPLETED_SALES)),
    "revenue/cancelled_amount": cents(zero_if_null(m.CANCELLED_AMOUNT)),
    "revenue/net_sales_after_cancellations": cents(
        difference(zero_if_null(m.COMPLETED_SALES), zero_if_null(m.CANCELLED_AMOUNT))
    ),
    "customers/total_rows": m.LINE_COUNT,
    "customers/missing_customer_id_rows": count_lines_where(m.LACKS_CUSTOMER),
    "customers/missing_customer_id_rate_percent": percent(
        count_lines_where(m.LACKS_CUSTOMER), m.LINE_COUNT
    ),
    "duplicates/row_count": count_lines_where("is_duplicate_row"),
    "duplicates/completed_sales_amount": zero_if_null(
        f"{m.COMPLETED_SALES} FILTER (WHERE is_duplicate_row)"
    ),
}


def profile_columns(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's position, data type, row count and null count in a single scan."""
    schema = table.select(*columns).schema
    counts = table.agg(
        *to_aliased_columns(
            row_count="count(*)", **{name: f"count({name})" for name in columns}
        )
    )
    stack_args = ", ".join(
        f"{to_sql_literals(name)}, {position}, {to_sql_literals(field.dataType.simpleString())}, "
        f"row_count, row_count - {name}"
        for position, (name, field) in enumerate(zip(columns, schema), start=1)
    )
    output_columns = "column_name, column_position, data_type, row_count, null_count"
    return counts.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS ({output_columns})"
    )


def profile_tables(
    tables: Mapping[str, DataFrame], label: str = "table_name"
) -> DataFrame:
    """Return the row count and column count of each table."""
    return union_all(
        *(
            table.selectExpr(
                f"{to_sql_literals(name)} AS {label}",
                "count(*) AS row_count",
                f"{len(table.columns)} AS column_count",
            )
            for name, table in tables.items()
        )
    )


def value_frequencies(table: DataFrame, column: str) -> DataFrame:
    """Count rows per non-null value of a column, returning ``(metric, value)`` rows."""
    return (
        table.filter(f"{column} IS NOT NULL")
        .groupBy(column)
        .count()
        .toDF("metric", "value")
    )


def review_cleaned_data(transactions: DataFrame, issues: DataFrame) -> DataFrame:
    """Summarize cleaned transactions and their issue log as ``(section, metric, value)`` rows."""
    totals = summarize(with_boolean_flags(transactions), **_REVIEW_TOTALS)
    return union_all(
        unpivot_metrics(totals, value_type="double").selectExpr(
            "split_part(metric, '/', 1) AS section",
            "split_part(metric, '/', 2) AS metric",
            "value",
        ),
        derive(
            value_frequencies(transactions, "transaction_status"), section="'status'"
        ),
        derive(value_frequencies(issues, "issue_type"), section="'issue_type'"),
    )


def find_peak_months(monthly_kpis: DataFrame) -> DataFrame:
    """Return the peak month for each of sales, cancellations and data issues, breaking ties by earliest month."""
    stack_args = ", ".join(
        f"{to_sql_literals(finding)}, {cents(kpi)}"
        for finding, kpi in _PEAK_METRICS.items()
    )
    candidates = monthly_kpis.selectExpr(
        "invoice_year_month AS label",
        f"stack({len(_PEAK_METRICS)}, {stack_args}) AS (finding, value)",
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY finding ORDER BY value DESC, label NULLS LAST)"
    )
    return (
        derive(candidates, rank=rank_expr)
        .filter("rank = 1")
        .select("finding", "label", "value")
    )


def find_top_seller(ranking: DataFrame, key: str, finding: str) -> DataFrame:
    """Return the top entry of a sales ranking as a ``(finding, label, value)`` row."""
    top_seller = order_by_metric(ranking, "total_completed_sales", key).limit(1)
    return top_seller.select(
        *to_aliased_columns(
            finding=to_sql_literals(finding), label=key, value="total_completed_sales"
        )
    )


def sales_shares(coverage: DataFrame) -> DataFrame:
    """Return the percentage of sales per customer ID status as ``(finding, label, value)`` rows."""
    sales_expr = cents("completed_sales_amount")
    total_sales = coverage.selectExpr(f"{cents(f'sum({sales_expr})')} AS total")
    return attach_scalar_columns(coverage, total_sales).select(
        *to_aliased_columns(
            finding="concat(customer_id_status, ' share')",
            label="customer_id_status",
            value=percent(sales_expr, "total"),
        )
    )


def build_headline_findings(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Combine peak months, the top country and product, and sales shares by customer ID status."""
    return union_all(
        find_peak_months(reports["monthly_kpi_summary"]),
        find_top_seller(reports["top_countries_by_sales"], "country", "Top country"),
        find_top_seller(reports["top_products_by_sales"], "stock_code", "Top product"),
        sales_shares(reports["customer_id_coverage"]),
    )


def build_chart_series(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Build series for two line charts ordered by month and four bar charts ordered by ascending value."""

    def build_series(
        series_name: str,
        report: DataFrame,
        label: str,
        value: str,
        sort_by_value: bool = True,
    ):
        sort_key = value if sort_by_value else "NULL"
        return report.select(
            *to_aliased_columns(
                series=to_sql_literals(series_name),
                label=label,
                value=value,
                _order=sort_key,
            )
        )

    month_column = "invoice_year_month"
    monthly_kpis = reports["monthly_kpi_summary"].filter(f"{month_column} IS NOT NULL")
    product_label = (
        f"concat(stock_code, ' - ', left(product_description, {LABEL_WIDTH}))"
    )
    chart_points = union_all(
        build_series(
            "monthly_completed_sales",
            monthly_kpis,
            month_column,
            "completed_sales_amount",
            sort_by_value=False,
        ),
        build_series(
            "monthly_net_sales_after_cancellations",
            monthly_kpis,
            month_column,
            "net_sales_after_cancellations",
            sort_by_value=False,
        ),
        *(
            build_series(name, reports[name], label, value)
            for name, label, value in (
                ("top_countries_by_sales", "country", "total_completed_sales"),
                ("top_products_by_sales", product_label, "total_completed_sales"),
                ("data_quality_issue_summary", "issue_type", "issue_count"),
            )
        ),
        build_series(
            "completed_sales_by_customer_id_status",
            reports["customer_id_coverage"],
            "customer_id_status",
            "completed_sales_amount",
        ),
    )
    position_expr = "row_number() OVER (PARTITION BY series ORDER BY _order NULLS LAST, label NULLS LAST)"
    return chart_points.selectExpr(
        "series", f"{position_expr} AS position", "label", "value"
    )
