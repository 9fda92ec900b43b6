"""Bounded, deterministic samples of labelled documents for training classifiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, octet_length, xxhash64

from tillbook.llm.shards import sanitize_text
from tillbook.sources.scratch import materialize


def held_out() -> Column:
    """Flag the 20% of documents held out for evaluation. The flag is null if the id is null."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample ``(draw, text, label)`` for at most ``max_rows`` documents and ``max_bytes`` of text.

    Documents are selected in order of ``draw``, a hash of the id, so the sample is independent of
    partitioning. Texts are never truncated. Null ids and labels other than 0 and 1 are dropped,
    rows are deduplicated, and conflicting labels resolve to 1.
    """
    valid_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    valid_labels = (
        valid_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled = valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
    sampled = sampled.orderBy(xxhash64("doc_id")).limit(max_rows)
    texts = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    texts = texts.groupBy("doc_id", "label").agg(F.max(sanitize_text()).alias("text"))
    texts = materialize(texts.select(xxhash64("doc_id").alias("draw"), "text", "label"))
    # The unpartitioned window is safe because it processes only the sizes of the sampled rows.
    sizes = texts.select("draw", octet_length("text").alias("size"))
    running_totals = sizes.filter(col("size") <= max_bytes).select(
        "draw", F.sum("size").over(Window.orderBy("draw")).alias("filled")
    )
    return texts.join(
        broadcast(running_totals.filter(col("filled") <= max_bytes)), "draw", "semi"
    )
