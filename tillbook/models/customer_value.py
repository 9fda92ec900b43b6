"""Predict each customer's repeat purchase probability and sales over the next 90 days.

Training features are computed as of 90 days before the cutoff, and labels come from the period
between then and the cutoff. Predicted sales are the repeat purchase probability times the typical
spend of similar repeat buyers.
"""

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from tillbook.functions import measures as m
from tillbook.functions.columns import derive
from tillbook.functions.measures import summarize
from tillbook.functions.money import cents, zero_if_null
from tillbook.jobs.running import resolve_output_folder
from tillbook.models.learning import (
    evaluate_classifier,
    build_regression,
    save_model,
    add_prior_examples,
)
from tillbook.plans.cleaning import read_report_lines
from tillbook.sources.exchange import export_csv
from tillbook.sources.scratch import materialize

CUTOFF = date(2024, 9, 1)
HORIZON = timedelta(days=90)

# No sum of amounts exceeds e**70. This cap keeps extreme extrapolations finite.
_MAX_LOG_SPEND = 70

# Aggregates over a customer's past purchase days; ``age`` is the number of days before the cutoff.
_FEATURES = {
    "recency": "min(age) FILTER (WHERE age > 0)",
    "tenure": "max(age) FILTER (WHERE age > 0)",
    "purchase_days": "count_if(age > 0)",
    "recent_purchase_days": f"count_if(age BETWEEN 1 AND {HORIZON.days})",
    "sales_per_day": "avg(CAST(sales AS double)) FILTER (WHERE age > 0)",
}


def purchase_days(transactions: DataFrame) -> DataFrame:
    """Aggregate completed sales per known customer and day, the model's only input."""
    purchases = transactions.filter(f"{m.IS_COMPLETED} AND {m.HAS_CUSTOMER}")
    with_day = derive(purchases, day="CAST(invoice_date AS date)")
    return summarize(
        with_day, "customer_id", "day", sales=zero_if_null(m.COMPLETED_SALES)
    )


def build_customer_features(daily_purchases: DataFrame, cutoff: date) -> DataFrame:
    """Build point-in-time features and labels for customers who purchased before the cutoff."""
    in_horizon = f"age BETWEEN {1 - HORIZON.days} AND 0"
    return summarize(
        derive(daily_purchases, age=f"datediff(DATE '{cutoff}', day)"),
        "customer_id",
        bought_again=f"bool_or({in_horizon})",
        actual_sales=f"CAST({cents(zero_if_null(f'sum(sales) FILTER (WHERE {in_horizon})'))} AS double)",
        **{name: f"log1p({expr})" for name, expr in _FEATURES.items()},
    ).filter("recency IS NOT NULL")


def train_customer_value_model(
    daily_purchases: DataFrame, cutoff: date = CUTOFF
) -> PipelineModel:
    """Fit the repeat purchase and spend regressions on ``purchase_days`` rows before the cutoff."""
    examples = derive(
        build_customer_features(
            daily_purchases.filter(f"day < DATE '{cutoff}'"), cutoff - HORIZON
        ),
        repeated="CAST(bought_again AS double)",
        spent="log1p(actual_sales)",
        everyone="1D",
        repeaters="CAST(bought_again AS double)",
    )
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        build_regression(
            "binomial", label="repeated", weight="everyone", prediction="chance"
        ),
        build_regression(
            "gaussian", label="spent", weight="repeaters", prediction="log_spend"
        ),
    ]
    train = add_prior_examples(
        examples, _FEATURES, ["repeated", "spent"], ["everyone", "repeaters"]
    )
    return Pipeline(stages=stages).fit(materialize(train))


def predict_customer_value(
    daily_purchases: DataFrame, model: PipelineModel, cutoff: date = CUTOFF
) -> DataFrame:
    """Return predictions and actuals per customer for the 90 days starting at the cutoff."""
    spend = f"expm1(least(greatest(log_spend, 0), {_MAX_LOG_SPEND}))"
    return model.transform(build_customer_features(daily_purchases, cutoff)).selectExpr(
        *("customer_id", "bought_again", "actual_sales"),
        "round(chance, 6) AS repeat_probability",
        f"round(chance * {spend}, 2) AS predicted_sales",
    )


def customer_value_model(
    spark: SparkSession, data_dir: str, output: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict 90-day repeat purchase probability and sales for each known customer."""
    daily_purchases = materialize(purchase_days(read_report_lines(spark, data_dir)))
    folder = f"{resolve_output_folder(spark, output)}/customer_value_model"
    model = train_customer_value_model(daily_purchases, cutoff)
    save_model(spark, f"{folder}/model", model)
    predictions = materialize(predict_customer_value(daily_purchases, model, cutoff))
    metrics = evaluate_classifier(
        predictions,
        "bought_again",
        "repeat_probability",
        mean_absolute_sales_error="avg(abs(predicted_sales - actual_sales))",
        mean_actual_sales="avg(actual_sales)",
    )
    export_csv(metrics, folder, "quality")
    return predictions
