"""Approximate distinct counts and quantiles computed from compact, mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions import measures as m
from tillbook.functions.columns import derive, to_aliased_columns, to_sql_literals
from tillbook.functions.measures import summarize
from tillbook.functions.money import cents, zero_if_null
from tillbook.plans.cleaning import read_report_lines

UNDATED = "undated"

# 2**15 registers: at most 32 KB per sketch, with a standard error of 0.6 percent.
SKETCH_BITS = 15

# Maximum rank error of an approximate quantile, as a fraction of the order count.
RANK_ERROR = 1 / 2000

_DISTINCT_COUNT_INPUTS = {
    "completed_invoice_count": m.COMPLETED_INVOICE,
    "unique_product_count": "stock_code",
    "known_customer_count": m.KNOWN_CUSTOMER,
}


def monthly_sketches(transactions: DataFrame) -> DataFrame:
    """Return each month's line count and HyperLogLog sketches of invoices, products and customers."""
    # Sketches ignore empty strings, which are valid here. The prefix makes them count; nulls stay null.
    sketch_exprs = {
        name: f"hll_sketch_agg(concat('#', {expr}), {SKETCH_BITS})"
        for name, expr in _DISTINCT_COUNT_INPUTS.items()
    }
    with_period = derive(
        transactions, period=f"coalesce(invoice_year_month, '{UNDATED}')"
    )
    return summarize(
        with_period, "period", transaction_lines=m.LINE_COUNT, **sketch_exprs
    )


def _merge_sketches(sketches: DataFrame, period_expr: str) -> DataFrame:
    estimate_exprs = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))"
        for name in _DISTINCT_COUNT_INPUTS
    }
    grouped = derive(sketches, period=period_expr).groupBy("period")
    return grouped.agg(
        *to_aliased_columns(
            transaction_lines="sum(transaction_lines)", **estimate_exprs
        )
    )


def estimate_periods(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts for each month of ``monthly_sketches``, plus an overall ``all`` row."""
    return _merge_sketches(sketches, "explode(array(period, 'all'))")


def estimate_range(sketches: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Estimate distinct counts for a range of months, such as a quarter, without rescanning transactions."""
    sketches_in_range = sketches.filter(
        f"period BETWEEN {to_sql_literals(first_month)} AND {to_sql_literals(last_month)}"
    )
    return _merge_sketches(
        sketches_in_range, to_sql_literals(f"{first_month}..{last_month}")
    )


def order_value_quantiles(transactions: DataFrame) -> DataFrame:
    """Return each month's order count, approximate order value quantiles and maximum order value."""
    orders = summarize(
        transactions.filter(f"{m.IS_COMPLETED} AND invoice_no IS NOT NULL"),
        "invoice_year_month",
        "invoice_no",
        value=f"CAST({cents(zero_if_null(m.COMPLETED_SALES))} AS double)",
    )
    quantiles = (
        f"percentile_approx(value, array(0.5, 0.9, 0.99), {round(1 / RANK_ERROR)})"
    )
    return summarize(
        orders,
        "invoice_year_month",
        order_count="count(*)",
        p50=f"{quantiles}[0]",
        p90=f"{quantiles}[1]",
        p99=f"{quantiles}[2]",
        max_order_value="max(value)",
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly order value quantiles to show the distribution that the average hides."""
    return order_value_quantiles(read_report_lines(spark, data_dir))
