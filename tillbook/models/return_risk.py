"""Predict the probability that a sale is cancelled or returned within 30 days.

Return rates vary by product and by customer. Both are target-encoded as a lift: the log ratio of
observed returns to those expected at the overall rate. A logistic regression combines the two
lifts with the line's quantity and price. All four features are binned, in both training and
scoring, so any number of sales aggregates to a few thousand weighted rows.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from tillbook.functions import measures as m
from tillbook.functions.columns import derive, to_aliased_columns
from tillbook.jobs.running import resolve_output_folder, write_concurrently
from tillbook.models.learning import (
    evaluate_classifier,
    load_model,
    build_regression,
    save_model,
    add_prior_examples,
)
from tillbook.operators.asof import as_of_join
from tillbook.operators.joins import lookup
from tillbook.plans.cleaning import read_clean_lines
from tillbook.sources.exchange import export_csv
from tillbook.sources.files import Location
from tillbook.sources.scratch import materialize
from tillbook.sources.versions import resolve_current_version

CUTOFF = date(2024, 9, 1)
RETURN_WINDOW = "INTERVAL 30 DAYS"

_CUSTOMER_PRODUCT_KEY = ["customer_id", "stock_code"]
_LIFT_KEYS = {"customer_lift": "customer_id", "product_lift": "stock_code"}
_LINE_FEATURES = {
    "log_quantity": "round(2 * log1p(coalesce(quantity, 0))) / 2",
    "log_price": "round(2 * log1p(unit_price)) / 2",
}
_FOLDS = 5

# Pseudocount added to observed and expected returns; shrinks the lift of sparse keys toward zero.
_PSEUDO_RETURNS = 2


def build_labelled_sales(lines_df: DataFrame) -> DataFrame:
    """Label sales to known customers by whether they returned the product within the window."""
    is_valid = f"{m.HAS_CUSTOMER} AND stock_code IS NOT NULL AND NOT {m.IS_DATA_ISSUE}"
    columns = (
        "src_pos",
        *_CUSTOMER_PRODUCT_KEY,
        "invoice_date",
        "quantity",
        "unit_price",
        "transaction_status",
    )
    lines_df = materialize(lines_df.filter(is_valid).select(*columns))
    sales_df = lines_df.filter(m.IS_COMPLETED).drop("transaction_status")
    returns_df = lines_df.filter(m.IS_CANCELLED).select(
        *_CUSTOMER_PRODUCT_KEY, "invoice_date"
    )
    candidates_df = lookup(
        sales_df,
        returns_df.select(*_CUSTOMER_PRODUCT_KEY).distinct(),
        _CUSTOMER_PRODUCT_KEY,
        "semi",
    )
    returned_sales_df = materialize(
        as_of_join(
            candidates_df,
            returns_df,
            _CUSTOMER_PRODUCT_KEY,
            "invoice_date",
            "undone",
            forward=True,
        )
        .filter(f"undone.invoice_date <= invoice_date + {RETURN_WINDOW}")
        .selectExpr("src_pos", "true AS was_returned")
    )
    return sales_df.join(returned_sales_df, "src_pos", "left").fillna(
        {"was_returned": False}
    )


def _compute_lifts(history_df: DataFrame, key: str, overall_rate: float) -> DataFrame:
    """Compute the overall and out-of-fold lift for each key and fold.

    Training uses the out-of-fold lift to avoid target leakage from a sale's own label.
    """

    def build_lift_expr(returns: str, sales: str) -> str:
        expected = f"({sales}) * {overall_rate}D"
        return f"round(ln(({returns} + {_PSEUDO_RETURNS}) / ({expected} + {_PSEUDO_RETURNS})), 1)"

    counts = to_aliased_columns(sales="count(*)", returns="count_if(was_returned)")
    total_returns, total_sales = (
        f"sum({name}) OVER (PARTITION BY {key})" for name in ("returns", "sales")
    )
    return derive(
        history_df.groupBy(key, "fold").agg(*counts),
        overall=build_lift_expr(total_returns, total_sales),
        out_of_fold=build_lift_expr(
            f"{total_returns} - returns", f"{total_sales} - sales"
        ),
    )


@dataclass(frozen=True)
class ReturnRisk:
    """Trained return risk model with customer and product lift tables and a classifier."""

    lifts: dict[str, DataFrame]
    classifier: PipelineModel

    @classmethod
    def learn(cls, sales_df: DataFrame, cutoff: date = CUTOFF) -> "ReturnRisk":
        """Train on ``build_labelled_sales`` rows whose return window ends before the cutoff."""
        matured_df = sales_df.filter(
            f"invoice_date + {RETURN_WINDOW} < TIMESTAMP_NTZ '{cutoff} 00:00:00'"
        )
        history_df = derive(
            matured_df,
            fold=f"pmod(xxhash64({', '.join(_CUSTOMER_PRODUCT_KEY)}), {_FOLDS})",
        )
        overall_rate = (
            history_df.selectExpr("avg(CAST(was_returned AS int))").first()[0] or 0.0
        )
        lift_tables = write_concurrently(
            {
                name: _compute_lifts(history_df, key, overall_rate)
                for name, key in _LIFT_KEYS.items()
            },
            lambda _, df: materialize(df),
        )
        features_df = history_df
        for name, key in _LIFT_KEYS.items():
            out_of_fold_df = lift_tables[name].selectExpr(
                key, "fold", f"out_of_fold AS {name}"
            )
            features_df = lookup(
                features_df, out_of_fold_df, [key, "fold"], skewed_like=history_df
            )

        binned_df = features_df.groupBy(
            *_LIFT_KEYS, *to_aliased_columns(**_LINE_FEATURES)
        ).agg(
            *to_aliased_columns(
                returned="avg(CAST(was_returned AS int))",
                sales="CAST(count(*) AS double)",
            )
        )
        feature_cols = [*_LIFT_KEYS, *_LINE_FEATURES]
        stages = [
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            build_regression(
                "binomial", label="returned", weight="sales", prediction="chance"
            ),
        ]
        train_df = materialize(
            add_prior_examples(binned_df, feature_cols, ["returned"], ["sales"])
        )
        lifts = {
            name: lift_tables[name].selectExpr(key, f"overall AS {name}").distinct()
            for name, key in _LIFT_KEYS.items()
        }
        return cls(lifts, Pipeline(stages=stages).fit(train_df))

    def score(self, sales_df: DataFrame) -> DataFrame:
        """Add ``return_probability``. Unseen customers and products get a neutral lift of zero."""
        features_df = derive(sales_df, **_LINE_FEATURES)
        for name, key in _LIFT_KEYS.items():
            features_df = lookup(
                features_df, self.lifts[name], [key], skewed_like=sales_df
            )
        scored_df = self.classifier.transform(features_df.fillna(0.0, list(_LIFT_KEYS)))
        return scored_df.selectExpr(
            *sales_df.columns, "round(chance, 6) AS return_probability"
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        save_model(spark, model_dir, self.classifier, **self.lifts)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ReturnRisk":
        version_dir = resolve_current_version(Location(spark, model_dir))
        lifts = {
            name: spark.read.parquet((version_dir / name).path) for name in _LIFT_KEYS
        }
        return cls(lifts, load_model(spark, version_dir.path))


def return_risk_model(
    spark: SparkSession, data_dir: str, output: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the 30-day return probability of sales on or after the cutoff."""
    sales_df = build_labelled_sales(read_clean_lines(spark, data_dir))
    output_dir = f"{resolve_output_folder(spark, output)}/return_risk_model"
    model = ReturnRisk.learn(sales_df, cutoff)
    model.save(spark, f"{output_dir}/model")
    holdout_df = sales_df.filter(f"invoice_date >= TIMESTAMP_NTZ '{cutoff} 00:00:00'")
    scored_df = materialize(
        model.score(holdout_df).select(
            "src_pos", *_CUSTOMER_PRODUCT_KEY, "was_returned", "return_probability"
        )
    )
    export_csv(
        evaluate_classifier(scored_df, "was_returned", "return_probability"),
        output_dir,
        "quality",
    )
    return scored_df
