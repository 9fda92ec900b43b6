"""Classify support tickets into categories using naive Bayes on unigrams and bigrams."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, StringIndexer
from pyspark.sql import DataFrame, SparkSession

from tillbook.errors import InputError
from tillbook.functions.columns import derive, to_aliased_columns
from tillbook.functions.text import trim_whitespace
from tillbook.jobs.running import resolve_output_folder
from tillbook.models.learning import save_model
from tillbook.sources.exchange import export_csv
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table

CUTOFF = date(2024, 10, 1)

_NUM_TERM_FEATURES = 1 << 15
# The model holds one weight per feature and category in a local matrix: 64 MB at this limit.
MAX_CATEGORIES = 256


def with_labels(tickets_df: DataFrame) -> DataFrame:
    """Add ``actual_category``: the trimmed, lowercased category, or null if blank."""
    return derive(
        tickets_df, actual_category=f"nullif(lower({trim_whitespace('category')}), '')"
    )


def _with_terms(tickets_df: DataFrame) -> DataFrame:
    """Add binary term features, so repeated text such as a pasted thread cannot dominate."""
    text_expr = "lower(concat_ws(' ', issue_summary, reported_symptom))"
    tokenized_df = derive(
        tickets_df, words=rf"regexp_extract_all({text_expr}, r'[\p{{L}}\p{{N}}]+', 0)"
    )
    bigrams_df = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized_df)
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=_NUM_TERM_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(derive(bigrams_df, terms="concat(words, pairs)"))


def train_routing_model(labelled_df: DataFrame) -> PipelineModel | None:
    """Train on tickets that have an ``actual_category``, or return None if there are none."""
    train_df = labelled_df.filter("actual_category IS NOT NULL")
    num_categories = train_df.select("actual_category").distinct().count()
    if not num_categories:
        return None
    if num_categories > MAX_CATEGORIES:
        raise InputError(
            f"Map the {num_categories} categories to at most {MAX_CATEGORIES} first."
        )
    label_indexer = StringIndexer(inputCol="actual_category", outputCol="label").fit(
        train_df
    )
    stages = [
        label_indexer,
        NaiveBayes(smoothing=0.1),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(_with_terms(train_df))


def route_tickets(tickets_df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_category``, based only on the ticket's summary and symptom."""
    if model is None:
        return derive(tickets_df, predicted_category="CAST(NULL AS string)")
    without_label_indexer = PipelineModel(model.stages[1:])
    predictions_df = without_label_indexer.transform(_with_terms(tickets_df))
    return predictions_df.select(*tickets_df.columns, "predicted_category")


def ticket_category_model(
    spark: SparkSession, data_dir: str, output: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Train on tickets before the cutoff and classify the rest, including undated tickets."""
    tickets_df = with_labels(read_table(spark, data_dir, "support_tickets"))
    output_dir = f"{resolve_output_folder(spark, output)}/ticket_category_model"
    is_before_cutoff = f"coalesce(created_date < DATE '{cutoff}', false)"
    model = train_routing_model(tickets_df.filter(is_before_cutoff))
    if model is not None:
        save_model(spark, f"{output_dir}/model", model)
    predictions_df = route_tickets(tickets_df.filter(f"NOT {is_before_cutoff}"), model)
    predictions_df = materialize(
        predictions_df.select("ticket_id", "actual_category", "predicted_category")
    )
    metrics = to_aliased_columns(
        labelled_tickets="count(actual_category)",
        accuracy="avg(CAST(actual_category = predicted_category AS int))",
    )
    export_csv(predictions_df.agg(*metrics), output_dir, "quality")
    return predictions_df
