"""Five-stage pipeline that cleans and tokenizes raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage but the last preserves the schema
of ``docs``, including any extra columns. Text is never truncated, null text is treated as empty,
and empty input produces empty output. Nulls in other columns pass through. Each row is evaluated
on its own text, so duplicate rows get the same result, except in near-duplicate removal.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, struct, when

from tillbook.llm import decontamination, jaccard, pieces, secrets, toxicity
from tillbook.llm.labelled import held_out
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all columns in a ``row`` struct so operators can't replace them."""
    return docs.select("text", struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the training labels and drop the documents it predicts are toxic."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~held_out())
    scored = toxicity.score_toxicity(
        _wrap_rows(docs), toxicity.train_toxicity_model(docs, train_labels)
    )
    return scored.filter("predicted = 0").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates.

    Rows that share an id are deduplicated to a single row with the maximum text value. Rows with
    a null id or no words never match another row and are kept.
    """
    return jaccard.keep_one_per_component(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop whole documents that contain a benchmark passage, since the answer is often nearby."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    scanned = decontamination.find_benchmark_passages(_wrap_rows(docs), benchmark)
    return scanned.filter("n_hit = 0").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for rows whose text changed."""
    model = secrets.train_randomness_model(secrets.build_self_labelled_samples(docs))
    masked = secrets.redact_secrets(secrets.find_secrets(_wrap_rows(docs), model))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        has_secrets = size("secrets") > 0
        row = row.withField(
            "n_chars", when(has_secrets, length).otherwise(col("row.n_chars"))
        )
    return masked.select(row.alias("row")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``ids``, ``n_tokens`` and ``lossless`` (true if ids decode to the text)."""
    token_columns = {
        "ids": col("ids"),
        "n_tokens": size("ids").cast("long"),
        "lossless": col("decoded") == coalesce("text", lit("")),
    }
    encoded = pieces.encode_pieces(_wrap_rows(docs.drop(*token_columns)), decode=True)
    return encoded.select(
        "row.*", *(column.alias(name) for name, column in token_columns.items())
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
