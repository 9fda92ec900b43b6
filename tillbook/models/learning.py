"""Shared utilities for training, evaluating and persisting models."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.columns import to_aliased_columns
from tillbook.operators.joins import union_all
from tillbook.sources.files import Location
from tillbook.sources.versions import VersionStore, resolve_current_version

_PRIOR_WEIGHT = 0.01


def save_model(
    spark: SparkSession, model_dir: str, stages: PipelineModel, **tables: DataFrame
) -> None:
    """Save a fitted pipeline and its supporting tables as the current model version."""

    def write_version(version_dir: Location) -> None:
        stages.save((version_dir / "stages").path)
        for name, table_df in tables.items():
            table_df.write.parquet((version_dir / name).path)

    VersionStore(Location(spark, model_dir)).add(write_version)


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the most recently saved pipeline from ``model_dir``."""
    return PipelineModel.load(
        (resolve_current_version(Location(spark, model_dir)) / "stages").path
    )


def build_regression(
    family: str, label: str, weight: str, prediction: str
) -> GeneralizedLinearRegression:
    """Build a lightly regularized GLM, which Newton's method fits in a few iterations."""
    return GeneralizedLinearRegression(
        family=family,
        labelCol=label,
        weightCol=weight,
        predictionCol=prediction,
        regParam=1e-3,
        tol=1e-4,
    )


def add_prior_examples(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_cols: Sequence[str],
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add a low-weight synthetic example per class so a model can be fitted on empty input."""
    prior_df = df.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        *(f"0D AS {name}" for name in feature_cols),
        *(f"CAST(id AS double) AS {name}" for name in label_cols),
        *(f"{_PRIOR_WEIGHT}D AS {name}" for name in weight_cols),
    )
    return union_all(df.select(*prior_df.columns), prior_df)


def evaluate_classifier(
    scored_df: DataFrame, label_col: str, probability_col: str, **extra_metrics: str
) -> DataFrame:
    """Return one row of binary classification metrics, including any ``extra_metrics``."""
    predictions_df = scored_df.selectExpr(
        f"CAST({label_col} AS double) AS label", probability_col
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol=probability_col).evaluate(
        predictions_df
    )
    return scored_df.agg(
        *to_aliased_columns(
            cases="count(*)",
            observed_rate=f"avg(CAST({label_col} AS int))",
            predicted_rate=f"avg({probability_col})",
            area_under_roc=f"if(bool_or({label_col}) AND NOT bool_and({label_col}), {auc}D, NULL)",
            **extra_metrics,
        )
    )
