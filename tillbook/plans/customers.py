"""Analytics for known customers: cohort retention, RFM scores and matching returns to sales."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions import measures as m
from tillbook.functions.columns import derive, to_aliased_columns, to_sql_literals
from tillbook.functions.measures import summarize
from tillbook.functions.money import (
    cast_decimals_to_double,
    cents,
    zero_if_null,
    percent,
)
from tillbook.operators.asof import as_of_join
from tillbook.operators.joins import attach_scalar_columns, lookup
from tillbook.operators.metrics import unpivot_metrics
from tillbook.operators.quantiles import exact_quantiles
from tillbook.plans.cleaning import read_clean_lines, read_report_lines
from tillbook.sources.scratch import materialize

SCORE_LEVELS = 5

# Input metric for each score, signed so that higher is better.
_RFM_SCORE_INPUTS = {
    "recency_score": "-recency_days",
    "frequency_score": "invoice_count",
    "value_score": "completed_sales_amount",
}


def retention_by_cohort(transactions: DataFrame) -> DataFrame:
    """Compute active customers and sales by first-purchase month and months elapsed."""
    monthly_activity = summarize(
        transactions.filter(f"{m.IS_COMPLETED} AND {m.HAS_CUSTOMER}"),
        "customer_id",
        "invoice_year_month",
        completed_sales_amount=m.COMPLETED_SALES,
    )
    cohorts = derive(
        monthly_activity,
        cohort_month="min(invoice_year_month) OVER (PARTITION BY customer_id)",
    )
    cohort_activity = summarize(
        cohorts,
        "cohort_month",
        "invoice_year_month",
        active_customers="count(*)",
        completed_sales_amount=cents(zero_if_null(m.COMPLETED_SALES)),
    )
    month_number = (
        "(12 * CAST(left({0}, 4) AS int) + CAST(right({0}, 2) AS int))".format
    )
    # Every member is active in the cohort's first month, so the maximum is the cohort size.
    with_cohort_size = derive(
        cohort_activity,
        cohort_size="max(active_customers) OVER (PARTITION BY cohort_month)",
    )
    return with_cohort_size.selectExpr(
        "cohort_month",
        f"{month_number('invoice_year_month')} - {month_number('cohort_month')} AS months_since",
        "cohort_size",
        "active_customers",
        f"{percent('active_customers', 'cohort_size')} AS retention_percent",
        "completed_sales_amount",
    )


def compute_rfm_metrics(transactions: DataFrame) -> DataFrame:
    """Compute days since last purchase, invoice count and sales for each known buyer.

    Recency is relative to the latest sale in the data, including sales to unknown customers.
    """
    customer_totals = materialize(
        summarize(
            transactions.filter(m.IS_COMPLETED),
            "customer_id",
            last_day="CAST(max(invoice_date) AS date)",
            invoice_count="count(DISTINCT invoice_no)",
            completed_sales_amount=cents(zero_if_null(m.COMPLETED_SALES)),
        )
    )
    with_reference_date = attach_scalar_columns(
        customer_totals.filter(m.HAS_CUSTOMER),
        customer_totals.selectExpr("max(last_day) AS today"),
    )
    return with_reference_date.selectExpr(
        "customer_id",
        "datediff(today, last_day) AS recency_days",
        "invoice_count",
        "completed_sales_amount",
    )


def add_rfm_scores(rfm_metrics: DataFrame) -> DataFrame:
    """Add three RFM scores from 1 to 5: 1 plus a point per 20% of customers ranked strictly lower.

    A customer outranks k fifths exactly when the metric exceeds the k-th quintile, so twelve cut
    points replace three global rankings.
    """
    quintiles = {f"cut{k}": Fraction(k, SCORE_LEVELS) for k in range(1, SCORE_LEVELS)}
    metric_values = unpivot_metrics(
        rfm_metrics.select(*to_aliased_columns(**_RFM_SCORE_INPUTS))
    )
    cut_points = exact_quantiles(
        metric_values, ["metric"], "value", quintiles
    ).selectExpr(
        *(
            f"max(if(metric = {to_sql_literals(score)}, {quintile}, NULL)) AS {score}_{quintile}"
            for score in _RFM_SCORE_INPUTS
            for quintile in quintiles
        )
    )
    scores = {
        score: "1 + "
        + " + ".join(
            f"CAST({metric_expr} > {score}_{quintile} AS int)" for quintile in quintiles
        )
        for score, metric_expr in _RFM_SCORE_INPUTS.items()
    }
    return derive(attach_scalar_columns(rfm_metrics, cut_points), **scores).drop(
        *cut_points.columns
    )


def trace_returns(lines: DataFrame) -> DataFrame:
    """As-of join each cancellation or return to the customer's latest purchase of the product."""
    join_keys = ["customer_id", "stock_code"]
    is_traceable = (
        f"{m.HAS_CUSTOMER} AND stock_code IS NOT NULL AND invoice_date IS NOT NULL"
    )
    sale_columns = (*join_keys, "invoice_date", "src_pos", "invoice_no")
    amount_column = "cancelled_amount"
    lines = materialize(
        lines.select(*sale_columns, amount_column, "transaction_status")
    )
    returns = lines.filter(m.IS_CANCELLED).select(
        "src_pos", *join_keys, "invoice_date", amount_column
    )
    # Returns are rare, so semi-joining sales on the return keys leaves few rows to sort.
    return_keys = returns.filter(is_traceable).select(*join_keys).distinct()
    sales = lines.filter(m.IS_COMPLETED).select(*sale_columns)
    joined = as_of_join(
        returns,
        lookup(sales, return_keys, join_keys, "semi"),
        join_keys,
        "invoice_date",
        "sale",
    )
    return joined.selectExpr(
        *("src_pos", *join_keys, "cancelled_amount"),
        f"CASE WHEN NOT ({is_traceable}) THEN 'untraceable' WHEN sale IS NULL THEN 'no_sale' "
        "ELSE 'matched' END AS outcome",
        "sale.src_pos AS sale_src_pos",
        "sale.invoice_no AS sale_invoice_no",
        "datediff(CAST(invoice_date AS date), CAST(sale.invoice_date AS date)) AS days_since_sale",
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention and sales for known customers by first-purchase cohort."""
    return cast_decimals_to_double(
        retention_by_cohort(read_report_lines(spark, data_dir))
    )


def customer_purchase_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each known buyer by recency, frequency and monetary value (RFM)."""
    return cast_decimals_to_double(
        add_rfm_scores(compute_rfm_metrics(read_report_lines(spark, data_dir)))
    )


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation or return to its most likely original sale."""
    return trace_returns(read_clean_lines(spark, data_dir))
