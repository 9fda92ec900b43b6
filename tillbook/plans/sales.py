"""Sales and cancellation reports by month, country, product and customer ID status."""

from pyspark.sql import DataFrame, SparkSession

from tillbook import labels
from tillbook.functions import measures as m
from tillbook.functions.columns import derive, to_aliased_columns, to_sql_literals
from tillbook.functions.measures import count_lines_where, most_frequent, summarize
from tillbook.functions.money import (
    cast_decimals_to_double,
    cents,
    difference,
    zero_if_null,
    ratio,
)
from tillbook.operators.ranking import TOP_N, order_by_metric
from tillbook.plans.cleaning import read_report_lines

MONTH = "invoice_year_month"


def status_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate line count, sales and cancelled amount by status, most frequent first."""
    report = summarize(
        transactions,
        "transaction_status",
        row_count=m.LINE_COUNT,
        completed_sales_amount=cents(m.COMPLETED_SALES),
        cancelled_amount=cents(m.CANCELLED_AMOUNT),
    )
    return order_by_metric(report, "row_count", "transaction_status")


def sales_by_month(transactions: DataFrame) -> DataFrame:
    """Aggregate completed lines and sales by month. The average excludes null amounts."""
    return summarize(
        transactions.filter(m.IS_COMPLETED),
        MONTH,
        completed_transaction_lines=m.LINE_COUNT,
        monthly_completed_sales=cents(m.COMPLETED_SALES),
        avg_completed_line_value=ratio(
            m.COMPLETED_SALES, count_lines_where("completed_sales_amount IS NOT NULL")
        ),
    ).orderBy(MONTH)


def best_countries(transactions: DataFrame, top: int = TOP_N) -> DataFrame:
    """Return the ``top`` countries by completed sales."""
    report = summarize(
        transactions.filter(m.IS_COMPLETED),
        "country",
        completed_transaction_lines=m.LINE_COUNT,
        total_completed_sales=cents(m.COMPLETED_SALES),
    )
    return order_by_metric(report, "total_completed_sales", "country").limit(top)


def best_products(transactions: DataFrame, top: int = TOP_N) -> DataFrame:
    """Return the ``top`` products by completed sales.

    Each product uses its most frequent description across all statuses, as in the product table.
    Computing it in the same pass as the sales avoids building and joining that table.
    """
    per_description = summarize(
        transactions,
        "stock_code",
        "description",
        line_count=m.LINE_COUNT,
        completed_lines=count_lines_where(m.IS_COMPLETED),
        units=f"sum(quantity * line_count) FILTER (WHERE {m.IS_COMPLETED})",
        sales=f"{m.COMPLETED_SALES} FILTER (WHERE {m.IS_COMPLETED})",
    )
    report = summarize(
        per_description,
        "stock_code",
        product_description=f"if(stock_code IS NULL, NULL, {most_frequent('description')})",
        completed_transaction_lines="sum(completed_lines)",
        units_sold="sum(units)",
        total_completed_sales=cents("sum(sales)"),
    ).filter("completed_transaction_lines > 0")
    return order_by_metric(report, "total_completed_sales", "stock_code").limit(top)


def top_products_with_descriptions(
    transactions: DataFrame, products: DataFrame, top: int = TOP_N
) -> DataFrame:
    """Return ``best_products`` with each code's lexicographically first description in ``products``."""
    top_products = best_products(derive(transactions, description="''"), top)
    min_description = to_aliased_columns(product_description="min(product_description)")
    descriptions = products.groupBy("stock_code").agg(*min_description)
    report = top_products.drop("product_description").join(
        descriptions, "stock_code", "left"
    )
    return order_by_metric(
        report.select(top_products.columns), "total_completed_sales", "stock_code"
    )


def cancellations_by(transactions: DataFrame, group_key: str) -> DataFrame:
    """Aggregate cancelled and returned lines and amounts by ``group_key``, largest amount first."""
    report = summarize(
        transactions.filter(m.IS_CANCELLED),
        group_key,
        cancelled_return_lines=m.LINE_COUNT,
        total_cancelled_amount=cents(m.CANCELLED_AMOUNT),
    )
    return order_by_metric(report, "total_cancelled_amount", group_key)


def cancellations_by_month(transactions: DataFrame) -> DataFrame:
    """Aggregate cancellations and returns by month, largest amount first."""
    return cancellations_by(transactions, MONTH)


def cancellations_by_country(transactions: DataFrame, top: int = TOP_N) -> DataFrame:
    """Return the ``top`` countries by cancelled and returned amount."""
    return cancellations_by(transactions, "country").limit(top)


def held_back_revenue(transactions: DataFrame) -> DataFrame:
    """Return the count and signed revenue of data-issue lines; empty if there are none."""
    return summarize(
        transactions.filter(m.IS_DATA_ISSUE),
        "transaction_status",
        issue_row_count=m.LINE_COUNT,
        raw_line_revenue_impact=cents(m.TOTAL_REVENUE),
    )


def _by_customer_id_status(transactions: DataFrame) -> DataFrame:
    status_labels = to_sql_literals(
        labels.MISSING_CUSTOMER_ID, labels.KNOWN_CUSTOMER_ID
    )
    return summarize(
        derive(
            transactions,
            customer_id_status=f"if(is_missing_customer_id, {status_labels})",
        ),
        "customer_id_status",
        transaction_lines=m.LINE_COUNT,
        completed_sales_amount=cents(m.COMPLETED_SALES),
    )


def customer_coverage(transactions: DataFrame) -> DataFrame:
    """Aggregate all lines and their sales by known or missing customer ID."""
    return order_by_metric(
        _by_customer_id_status(transactions), "transaction_lines", "customer_id_status"
    )


def completed_customer_coverage(transactions: DataFrame) -> DataFrame:
    """Aggregate completed lines and their sales by known or missing customer ID."""
    report = _by_customer_id_status(transactions.filter(m.IS_COMPLETED))
    return order_by_metric(report, "completed_sales_amount", "customer_id_status")


def revenue_bridge(transactions: DataFrame) -> DataFrame:
    """Build the monthly bridge: raw revenue - data-issue revenue - sign effect = net sales.

    The sign effect comes from cancellations booked with a positive value: raw revenue adds
    them, whereas net sales subtracts them.
    """
    total_exprs = {
        "raw_line_revenue": m.TOTAL_REVENUE,
        "data_issue_revenue": f"{m.TOTAL_REVENUE} FILTER (WHERE {m.IS_DATA_ISSUE})",
        "cancellation_sign_effect": (
            f"sum(line_revenue + cancelled_amount) FILTER (WHERE {m.IS_CANCELLED})"
        ),
        "completed_sales_amount": m.COMPLETED_SALES,
        "cancelled_amount": m.CANCELLED_AMOUNT,
        "net_sales_after_cancellations": difference(
            zero_if_null(m.COMPLETED_SALES), zero_if_null(m.CANCELLED_AMOUNT)
        ),
    }
    rounded_exprs = {
        name: cents(zero_if_null(expr)) for name, expr in total_exprs.items()
    }
    return summarize(transactions, MONTH, **rounded_exprs)


def transaction_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line count, sales and cancelled amount per transaction status."""
    return cast_decimals_to_double(status_totals(read_report_lines(spark, data_dir)))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completed sales and average line value per month."""
    return cast_decimals_to_double(sales_by_month(read_report_lines(spark, data_dir)))


def top_countries_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten countries by completed sales."""
    return cast_decimals_to_double(best_countries(read_report_lines(spark, data_dir)))


def top_products_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten products by completed sales, with their most frequent descriptions."""
    return cast_decimals_to_double(best_products(read_report_lines(spark, data_dir)))


def monthly_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and amount of cancelled and returned lines per month."""
    return cast_decimals_to_double(
        cancellations_by_month(read_report_lines(spark, data_dir))
    )


def cancelled_returns_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten countries by cancelled and returned amount."""
    return cast_decimals_to_double(
        cancellations_by_country(read_report_lines(spark, data_dir))
    )


def data_issue_revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and signed revenue of lines excluded as data issues."""
    return cast_decimals_to_double(
        held_back_revenue(read_report_lines(spark, data_dir))
    )


def customer_id_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total line count and sales for known and missing customer IDs."""
    return cast_decimals_to_double(
        customer_coverage(read_report_lines(spark, data_dir))
    )


def completed_sales_by_customer_id_status(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Report completed sales for known and missing customer IDs."""
    return cast_decimals_to_double(
        completed_customer_coverage(read_report_lines(spark, data_dir))
    )


def net_sales_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw revenue, completed sales and net sales by month."""
    return cast_decimals_to_double(revenue_bridge(read_report_lines(spark, data_dir)))
