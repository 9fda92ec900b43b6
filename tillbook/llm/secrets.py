"""Secret detection by regex patterns and randomness scoring, using only built-in expressions.

Two first-order character-level Markov models are trained on labelled samples: one on random
strings and one on ordinary identifiers. A long token is flagged as a secret if it is much more
likely under the random model, regardless of its context.
"""

import math
import string
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    create_map,
    explode,
    flatten,
    get,
    greatest,
    initcap,
    instr,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    repeat,
    reverse,
    right,
    sha2,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tillbook.llm.expressions import bind, find_regex_matches, prefix_scan, text_between
from tillbook.llm.shards import sanitize_text


class SecretPattern(NamedTuple):
    """A regex whose capture ``group`` is a secret if it has at least ``shortest`` characters."""

    pattern: str
    group: int
    shortest: int


SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        8,
    ),
    "access": SecretPattern("AKIA[A-Z0-9]+", 0, 16),
    "hex": SecretPattern("[0-9a-f]{32,}", 0, 32),
}
RANDOM_KIND = "random"
MASK = "[SECRET]"

# Characters allowed in a token, as a string and as a regex character class.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"

# Words commonly used in identifiers, in case the corpus itself has few of them.
IDENTIFIER_WORDS = """
abstract access account action adapter address application array async attribute backup batch
block body buffer builder button cache callback change check child class click client close
column command component config connection content context controller count create current
customer data database debug default delete description dialog directory display document
download element empty engine entry error event exception export factory field file filter flag
folder format frame function get global graph group handler hash header helper host image import
index input instance interface internal item job json key label layout length level library limit
line link list load local lock logger main manager map max message method model module name
network next node null number object offset open option order output package page parameter
parser path plugin pointer policy project property proxy public query queue range read record
remove report request resource response result row save schema search server service session set
size source start state status stream string support switch system table target task template
test text thread time type update user util value version view window with worker write zone
""".split()

# Pseudo-count given to the overall character frequencies in each row of a transition matrix.
_SMOOTHING = 20.0
# Clip each transition's score so that one unusual bigram cannot flag a word as a secret.
_TRANSITION_SCORE_LIMIT = 4.0


class RandomnessModel(NamedTuple):
    """Log-likelihood ratios for every transition between two characters of ``ALPHABET``."""

    ratios: tuple[float, ...]

    def log_ratio(self, token: Column) -> Column:
        """Return the random-to-ordinary log-likelihood ratio of an ``ALPHABET`` token, in nats."""
        ratios = split(lit(",".join(map(repr, self.ratios))), ",").cast("array<double>")
        char_indices = transform(
            split(token, ""), lambda char: instr(lit(ALPHABET), char) - 1
        )

        def score_transitions(indices: Column) -> Column:
            scores = transform(
                indices,
                lambda current, i: when(
                    i > 0, ratios[indices[i - 1] * len(ALPHABET) + current]
                ).otherwise(0.0),
            )
            return aggregate(scores, lit(0.0), lambda acc, score: acc + score)

        return bind(char_indices, score_transitions)


def _log_probabilities(bigram_counts: Counter) -> list[float]:
    """Return smoothed transition log-probabilities in row-major order; uniform if no counts."""
    row_totals = {a: sum(bigram_counts[a + b] for b in ALPHABET) for a in ALPHABET}
    column_totals = {
        b: sum(bigram_counts[a + b] for a in ALPHABET) + 1 for b in ALPHABET
    }
    weight = _SMOOTHING / sum(column_totals.values())
    return [
        math.log(
            (bigram_counts[a + b] + weight * column_totals[b])
            / (row_totals[a] + _SMOOTHING)
        )
        for a in ALPHABET
        for b in ALPHABET
    ]


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train both Markov models on ``samples (token, is_random)``, ignoring rows with nulls.

    At most ``2 * len(ALPHABET) ** 2`` counts are collected to the driver. If either class has no
    samples, all ratios are 0 and the model detects nothing.
    """
    bigrams = regexp_extract_all("token", lit(f"(?=({_TOKEN_CHARACTER}{{2}}))"), 1)
    bigrams_df = samples.select(
        col("is_random").cast("boolean"), explode(bigrams).alias("step")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, bigram, count in (
        bigrams_df.dropna().groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][bigram] = count
    if not all(counts.values()):
        return RandomnessModel((0.0,) * len(ALPHABET) ** 2)
    log_prob_pairs = zip(
        _log_probabilities(counts[True]), _log_probabilities(counts[False])
    )
    return RandomnessModel(
        tuple(
            round(max(-_TRANSITION_SCORE_LIMIT, min(a - b, _TRANSITION_SCORE_LIMIT)), 4)
            for a, b in log_prob_pairs
        )
    )


def _synthesize_identifiers(words: Column) -> Column:
    """Return each word plus a synthetic identifier in a common naming convention.

    The identifier combines the word with another word, a number or a run of separator characters.
    """

    def build_variants(word: Column, index: Column) -> Column:
        other = words[(index * 7 + 1) % size(words)]
        styles = array(
            concat(lower(word), initcap(other)),
            concat(initcap(word), initcap(other)),
            lower(concat_ws("_", word, other)),
            upper(concat_ws("_", word, other)),
            lower(concat_ws("-", word, other, (1990 + index % 40).cast("string"))),
            concat_ws("/", word, other),
            concat_ws("_", word, crc32(other).cast("string")),
            concat(repeat(lit(list("-_+/"))[index % 4], 8), word),
        )
        return array(word, styles[pmod(F.hash(word, index), size(styles))])

    return flatten(transform(words, build_variants))


def _synthesize_random_tokens(seed: Column) -> Column:
    """Hash the seed and encode the digest in common key formats, such as hex and Base64."""
    digest = sha2(seed.cast("string"), 384)
    base64 = F.base64(unhex(digest))
    alphanumeric = translate(base64, "+/", "")
    return array(
        left(digest, lit(32)),
        upper(right(digest, lit(16))),
        base64,
        translate(reverse(base64), "+/", "-_"),
        upper(left(alphanumeric, lit(24))),
        lower(right(alphanumeric, lit(24))),
    )


def build_self_labelled_samples(
    docs: DataFrame, max_documents: int = 2000
) -> DataFrame:
    """Build ``(token, is_random)`` samples from at most ``max_documents`` unlabelled documents.

    The documents' words and identifiers synthesised from them form the ordinary class, so the
    model learns the corpus's own languages. Digests of the document IDs form the random class.
    """
    sampled_ids_df = (
        docs.select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    sample_df = docs.select("doc_id", "text").join(broadcast(sampled_ids_df), "doc_id")
    sample_df = sample_df.groupBy("doc_id").agg(F.max(sanitize_text()).alias("text"))
    doc_words = regexp_extract_all(
        "text", lit("(?<![A-Za-z0-9])[A-Za-z][a-z]+(?![A-Za-z0-9])"), 0
    )
    slice_start = pmod(xxhash64("doc_id"), lit(len(IDENTIFIER_WORDS))).cast("int") + 1
    common_words = F.slice(
        split(lit(" ".join(IDENTIFIER_WORDS * 2)), " "), slice_start, 100
    )
    identifiers = bind(
        concat(array_distinct(doc_words), common_words), _synthesize_identifiers
    )
    tokens_by_label = create_map(
        lit(False), identifiers, lit(True), _synthesize_random_tokens(col("doc_id"))
    )
    tokens_df = sample_df.select(explode(tokens_by_label).alias("is_random", "tokens"))
    return tokens_df.select(explode("tokens").alias("token"), "is_random")


def _pack_span(match: Column) -> Column:
    """Pack a span into a long, as ``array_except`` hashes longs but compares structs pairwise."""
    return shiftleft(match["start"].cast("long"), 32) + (match["end"] - match["start"])


def _unpack_span(span: Column, kind: Column) -> Column:
    start = shiftright(span, 32).cast("int")
    length = (span % (1 << 32)).cast("int")
    return struct(
        start.alias("start"), kind.alias("kind"), (start + length).alias("end")
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel | None = None,
    min_token_length: int = 16,
    threshold: float = 12.0,
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets``: ``(kind, start, end)`` spans in code points, ordered by start and then kind.

    Each entry of ``SECRET_PATTERNS`` is matched independently, so spans of different kinds may
    overlap. Given a model, a token of at least ``min_token_length`` characters is added as kind
    ``random`` if its log-likelihood ratio reaches ``threshold`` and no pattern match has exactly
    the same span.

    By default an assignment's span covers only its value, which is the part to redact. With
    ``whole_matches`` it starts at the keyword, such as ``password``.
    """
    kinds = [*SECRET_PATTERNS, RANDOM_KIND]

    def find_spans(text: Column, pattern: str, group: int, predicate) -> Column:
        matches = find_regex_matches(text, pattern, group, whole_matches)
        return transform(
            F.filter(matches, lambda match: predicate(match["value"])), _pack_span
        )

    def find_pattern_spans(text: Column, pattern: SecretPattern) -> Column:
        return find_spans(
            text, *pattern[:2], lambda value: F.length(value) >= pattern.shortest
        )

    def find_spans_by_kind(text: Column) -> Column:
        pattern_spans = array(
            *(find_pattern_spans(text, pattern) for pattern in SECRET_PATTERNS.values())
        )
        if model is None:
            return pattern_spans
        token_pattern = (
            f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{min_token_length},}}"
        )
        random_spans = find_spans(
            text, token_pattern, 0, lambda value: model.log_ratio(value) >= threshold
        )
        return bind(
            pattern_spans,
            lambda s: concat(s, array(array_except(random_spans, flatten(s)))),
        )

    def unpack_spans(spans: Column, kind: Column) -> Column:
        return transform(spans, lambda span: _unpack_span(span, kind))

    sorted_spans = sort_array(
        flatten(transform(bind(sanitize_text(), find_spans_by_kind), unpack_spans))
    )
    secrets = transform(
        sorted_spans,
        lambda span: struct(
            lit(kinds)[span["kind"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return docs.withColumn("secrets", secrets)


def merge_secret_spans() -> Column:
    """Merge overlapping or adjacent ``secrets`` into sorted, disjoint ``(start, end)`` spans."""
    spans = col("secrets")

    def merge(running_max_ends: Column) -> Column:
        first_spans = F.filter(
            spans,
            lambda span, i: (i == 0) | (span["start"] > get(running_max_ends, i - 1)),
        )
        merged_ends = F.filter(
            running_max_ends,
            lambda end, i: coalesce(get(spans, i + 1)["start"] > end, lit(True)),
        )
        return zip_with(
            first_spans,
            merged_ends,
            lambda s, end: struct(s["start"].alias("start"), end.alias("end")),
        )

    return bind(prefix_scan(spans["end"], greatest), merge)


def redact_secrets(secrets_df: DataFrame, mask: str = MASK) -> DataFrame:
    """Replace spans from ``find_secrets`` with ``mask``. Texts without secrets are unchanged."""
    redacted_text = array_join(
        bind(merge_secret_spans(), lambda s: text_between(sanitize_text(), s)), mask
    )
    return secrets_df.withColumn(
        "text", when(size("secrets") > 0, redacted_text).otherwise(col("text"))
    )
