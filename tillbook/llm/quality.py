"""Quality rules learned from labelled text statistics, applied with built-in expressions only.

Words are delimited by ASCII whitespace, and lengths are in code points. Documents that are too
short or too repetitive always fail the base checks. The learned rules classify the rest.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tillbook.llm.decision_list import Rule, first_matching_rule, learn_rules
from tillbook.llm.expressions import bind, total
from tillbook.llm.labelled import sample_labelled_docs
from tillbook.llm.shards import sanitize_text

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WINDOW_SIZE = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Maps each count column to the regex whose matches it counts.
_PATTERN_COUNTS = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": "[A-Z]",
    "n_digits": "[0-9]",
    "n_stops": "[.!?]",
}

# Rule features besides ``n_words``, as (numerator, denominator). A zero denominator gives 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams of ``WINDOW_SIZE`` words within a text."""

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                *(get(sorted_ngrams, i + step)["window"] for step in (-1, 1))
            )

        def count_newly_covered(positions: Column) -> Column:
            width = lit(WINDOW_SIZE)
            return transform(
                positions, lambda pos, i: least(pos - get(positions, i - 1), width)
            )

        return total(
            bind(
                sort_array(F.filter(sorted_ngrams, is_duplicate)["at"]),
                count_newly_covered,
            )
        )

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("at"))
        )
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_duplicates, bind(sort_array(indexed), count_covered_words)
        ).otherwise(0)

    starts = sequence(lit(0), size(words) - WINDOW_SIZE)
    ngrams = transform(
        starts,
        lambda start: concat_ws(" ", *(words[start + k] for k in range(WINDOW_SIZE))),
    )
    return when(size(words) > WINDOW_SIZE, bind(ngrams, count_from_ngrams)).otherwise(0)


def _compute_text_counts(text: Column) -> Column:
    def build_counts_struct(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_distinct_words": size(array_distinct(words)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            **{name: regexp_count(text, lit(p)) for name, p in _PATTERN_COUNTS.items()},
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(struct(words.alias("words"), lines.alias("lines")), build_counts_struct)


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``RATIOS`` columns and their underlying counts. All are 0 for empty text.

    Blank lines are ignored. ``n_dup_lines`` counts lines that duplicate an earlier line.
    """
    counts = transform(array(sanitize_text()), _compute_text_counts)
    count_columns = docs.select(inline(counts)).columns
    counts_df = docs.drop(*count_columns).select("*", inline(counts))
    return counts_df.withColumns(
        {name: coalesce(try_divide(*pair), lit(0.0)) for name, pair in RATIOS.items()}
    )


def _fails_base_checks() -> Column:
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return (col("n_words") < MIN_WORDS) | too_repetitive


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = 8000, max_bytes: int = 256 << 20
) -> list[Rule]:
    """Learn rejection rules from at most ``max_rows`` documents and ``max_bytes`` of text.

    ``labels.quality`` is 0 for a low-quality document. Documents that fail the base checks are
    rejected regardless, so they are excluded from training. Returns no rules if there are no
    low-quality examples.
    """
    sample_df = sample_labelled_docs(docs, labels, "quality", max_rows, max_bytes)
    features = ["n_words", *RATIOS]
    rows = (
        add_text_statistics(sample_df)
        .filter(~_fails_base_checks())
        .select("draw", "label", *features)
        .collect()
    )
    label, *columns = (
        np.array([row[1:] for row in sorted(rows)]).reshape(-1, len(features) + 1).T
    )
    return learn_rules(dict(zip(features, columns)), label == 0)


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the text statistics, ``base_failed``, ``failed_rule`` and ``kept``.

    ``failed_rule`` describes the first matching rejection rule, or is null if none match.
    """
    evaluated_df = add_text_statistics(docs).withColumns(
        {"base_failed": _fails_base_checks(), "failed_rule": first_matching_rule(rules)}
    )
    return evaluated_df.withColumn(
        "kept", ~col("base_failed") & col("failed_rule").isNull()
    )
