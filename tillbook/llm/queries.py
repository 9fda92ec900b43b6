"""Summary queries that run each corpus operator over its full input table in a data directory.

Texts, spans and IDs are reported as counts and SHA-256 digests. Call the operators directly for
the full output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    try_element_at,
)

from tillbook.llm import (
    decontamination,
    extraction,
    jaccard,
    licenses,
    pieces,
    quality,
    repeats,
    secrets,
    token_counts,
    toxicity,
)
from tillbook.llm.labelled import held_out
from tillbook.sources.tables import read_table


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _count(values: Column | str) -> Column:
    return size(values).cast("long")


def _join_with_commas(values: Column) -> Column:
    return array_join(values.cast("array<string>"), ",")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard.similarity_components(_read_documents(spark, data_dir))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences detected in each document."""
    return licenses.scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id", "licenses", "license_family", "license_sentences"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans by kind. Assignment spans start at the keyword."""
    docs = _read_documents(spark, data_dir)
    model = secrets.train_randomness_model(secrets.build_self_labelled_samples(docs))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return _join_with_commas(
            transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end))
        )

    return secrets.find_secrets(docs, model, whole_matches=True).select(
        "doc_id",
        *(
            _count(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in secrets.SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*secrets.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        _count(filter_by_kind(secrets.RANDOM_KIND)).alias("n_random"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extraction.extract_main_text(read_table(spark, data_dir, "pages")).select(
        *("page_id", "url", "text"),
        length("text").cast("long").alias("n_chars"),
        *("paired_url", "n_shared_lines"),
    )


def tokens_before_and_after_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count before and after redacting pattern-matched secrets."""
    indexed_df = token_counts.index_tokens(_read_documents(spark, data_dir))
    secrets_df = secrets.find_secrets(indexed_df).withColumn("before", col("n_tokens"))
    edits = transform(
        secrets.merge_secret_spans(),
        lambda span: span.withField("replacement", lit(secrets.MASK)),
    )
    edits_df = secrets_df.withColumn("edits", edits).drop("secrets")
    return token_counts.apply_edits(edits_df, col("edits")).select(
        "doc_id",
        col("before").alias("n_tokens"),
        _count("edits").alias("n_edits"),
        col("n_tokens").alias("n_tokens_edited"),
        "n_reencoded",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination, measured by word 10-gram overlap."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_benchmark_passages(
        _read_documents(spark, data_dir), benchmark
    ).select(
        *("doc_id", "n_words", "n_hit"),
        _count("item_ids").alias("n_items"),
        sha2(_join_with_commas(col("item_ids")), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labels and report which documents pass and why others fail."""
    docs = _read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    rules = quality.learn_quality_rules(docs, labels.filter(~held_out()))
    return quality.apply_quality_rules(docs, rules).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "failed_rule"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing all repeated 200-byte substrings."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return repeats.remove_repeated_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        _count("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = _read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    model = toxicity.train_toxicity_model(docs, labels.filter(~held_out()))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's SentencePiece token IDs and the text they decode to."""
    return pieces.encode_pieces(_read_documents(spark, data_dir), decode=True).select(
        "doc_id",
        _count("ids").alias("n_tokens"),
        sha2(_join_with_commas(col("ids")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        coalesce(try_element_at("ends", lit(-1)), lit(0)).alias("n_aligned_bytes"),
    )
