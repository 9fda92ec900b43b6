"""Exact Jaccard self-join on word n-grams, using rare-first prefix filtering.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
With all n-grams ordered from rare to common, two similar sets must share one of their first few,
so only those prefixes are joined. Length and positional filters prune most candidate pairs, a
suffix filter prunes more, and each remaining pair is verified with one intersection.

A document's set is its distinct word n-grams, split on ASCII whitespace and with A-Z lower-cased.
A text with fewer than n words has one n-gram; one with no words has an empty set, which matches
nothing. N-grams are identified by 64-bit hashes. Rows are deduplicated by ``doc_id``, keeping the
lexicographically greatest text. Rows with a null id are never matched.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    max_by,
    struct,
)

from tillbook.llm.arrays import (
    HASH_MULTIPLIER,
    run_start_mask,
    to_list_array,
    sizes_to_offsets,
    to_bytes_list,
    concat_ranges,
    runs,
)
from tillbook.llm.buckets import (
    PACKED_RECORDS_SCHEMA,
    RecordType,
    BucketRouter,
    bucket_count,
    hash_to_buckets,
    unpack,
)
from tillbook.llm.shards import map_shards, split_into_shards, total_bytes
from tillbook.llm.words import WHITE_SPACE, split_words
from tillbook.operators.components import connected_components
from tillbook.operators.joins import estimate_size_bytes, two_sided_salted_join, lookup
from tillbook.sources.scratch import materialize

_BYTES_PER_WORD = 6
# An n-gram is a hot key at this sample count, which corresponds to about a quarter of a bucket.
_HOT_SAMPLE_COUNT = 16
# An n-gram's rank holds its frequency class in the top byte and its hash in the remaining bytes.
_HOT_CLASS = 127
_SUFFIX_FILTER_DEPTH = 2
_SALT = "xxhash64(doc_id)"
_PAIR_SALT = "xxhash64(a, b)"

# Record types that pair a document id with an n-gram hash, an n-gram rank, or the set size.
_NGRAM = RecordType("ngram", 2)
_RANK = RecordType("rank", 2)
_SIZE = RecordType("size", 2)


def _ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram hashes, concatenated, and the count per text."""
    words = split_words(texts, WHITE_SPACE)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_bytes_list(words.vocabulary)), np.uint64
    )
    lengths = np.diff(words.offsets)
    starts = sizes_to_offsets(np.maximum(lengths, n))
    padded = np.zeros(starts[-1] + n, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = hashes[words.codes]
    ngrams = np.zeros(starts[-1], np.uint64)
    for i in range(n):
        ngrams = (ngrams ^ ngrams >> np.uint64(29)) * HASH_MULTIPLIER + padded[
            i : i - n
        ]
    counts = np.maximum(lengths - n + 1, lengths > 0)
    ngrams = ngrams[concat_ranges(starts[:-1], counts)].view(np.int64)
    offsets = sizes_to_offsets(counts)
    for start, end in zip(offsets, offsets[1:]):
        ngrams[start:end].sort()
    distinct_mask = run_start_mask(ngrams)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return ngrams[distinct_mask], np.diff(sizes_to_offsets(distinct_mask)[offsets])


def _with_ngrams(docs: DataFrame, n: int) -> DataFrame:
    def compute_ngrams(texts: pa.Array) -> list[pa.Array]:
        ngrams, sizes = _ngram_sets(texts, n)
        return [to_list_array(sizes_to_offsets(sizes), ngrams)]

    return map_shards(docs, [col("text")], {"ngrams": "array<long>"}, compute_ngrams)


def _find_hot_ngrams(
    docs: DataFrame, n: int, num_buckets: int, bucket_bytes: float
) -> np.ndarray:
    """Find n-grams that would cause skew, at most four per bucket. Affects only load balancing."""
    fraction = min(1.0, 4 * _HOT_SAMPLE_COUNT * _BYTES_PER_WORD / max(bucket_bytes, 1))
    sampled = _with_ngrams(docs.sample(fraction, 0), n).selectExpr(
        "explode(ngrams) AS ngram"
    )
    hot = sampled.groupBy("ngram").count().filter(col("count") >= _HOT_SAMPLE_COUNT)
    hottest = hot.orderBy(desc("count")).limit(4 * num_buckets)
    return np.sort(np.array([row.ngram for row in hottest.collect()], np.int64))


def _is_hot(ngrams: np.ndarray, hot: np.ndarray) -> np.ndarray:
    if not len(hot):
        return np.zeros(len(ngrams), bool)
    return hot.take(hot.searchsorted(ngrams), mode="clip") == ngrams


def _route_ngrams(
    batches, n: int, route: BucketRouter, hot: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Route each n-gram to a bucket for counting. Hot n-grams are partitioned by document id."""
    for shard in split_into_shards(batches, "text"):
        doc_ids = shard["doc_id"].to_numpy()
        ngrams, sizes = _ngram_sets(shard["text"], n)
        ngram_doc_ids = np.repeat(doc_ids, sizes)
        bucket_ids = hash_to_buckets(
            np.where(_is_hot(ngrams, hot), ngram_doc_ids, ngrams), route.buckets
        )
        yield route.pack(_NGRAM, bucket_ids, [ngram_doc_ids, ngrams])
        yield route.pack(
            _SIZE, hash_to_buckets(doc_ids, route.buckets), [doc_ids, sizes]
        )


def _rank_ngrams(
    batches, route: BucketRouter, hot: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count a bucket's n-grams and route the ranks of shared ones to each document's bucket."""
    batches = list(batches)
    size_records, _ = unpack(batches, _SIZE)
    yield route.pack(
        _SIZE, hash_to_buckets(size_records[0], route.buckets), size_records
    )
    (doc_ids, ngrams), _ = unpack(batches, _NGRAM)
    order = np.argsort(ngrams)
    _, counts = runs(run_start_mask(ngrams[order]))
    freq_classes = np.empty(len(ngrams), np.int8)
    freq_classes[order] = np.repeat(
        np.minimum(4 * np.log2(counts), _HOT_CLASS).astype(np.int8), counts
    )
    freq_classes[_is_hot(ngrams, hot)] = _HOT_CLASS
    is_shared = freq_classes > 0
    ranks = (
        freq_classes[is_shared].astype(np.int64) << 56
        | ngrams[is_shared] & (1 << 56) - 1
    )
    yield route.pack(
        _RANK,
        hash_to_buckets(doc_ids[is_shared], route.buckets),
        [doc_ids[is_shared], ranks],
    )


def _assemble_sets(batches, percent: int) -> Iterator[pa.RecordBatch]:
    """Sort each document's shared n-grams, if it has enough to reach the similarity threshold."""
    batches = list(batches)
    (doc_ids, sizes), _ = unpack(batches, _SIZE)
    (rank_doc_ids, ranks), _ = unpack(batches, _RANK)
    order = np.argsort(rank_doc_ids, kind="stable")
    starts, ends = (
        np.searchsorted(rank_doc_ids[order], doc_ids, side)
        for side in ("left", "right")
    )
    rank_counts = np.where(100 * (ends - starts) >= percent * sizes, ends - starts, 0)
    ranks = ranks[order[concat_ranges(starts, rank_counts)]]
    offsets = sizes_to_offsets(rank_counts)
    digests = [None] * len(doc_ids)
    for row in np.flatnonzero(rank_counts):
        doc_ranks = ranks[offsets[row] : offsets[row + 1]]
        doc_ranks.sort()
        if len(doc_ranks) == sizes[row]:
            digests[row] = hashlib.sha256(doc_ranks).digest()
    yield pa.record_batch(
        [doc_ids, sizes, to_list_array(offsets, ranks), pa.array(digests, pa.binary())],
        ["doc_id", "size", "ranks", "digest"],
    )


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the lexicographically greatest text for each non-null id.

    Rows are shuffled only if there are duplicate ids, then materialized so the shuffle runs once.
    """
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    max_row = max_by(struct("*"), coalesce("text", lit(""))).alias("row")
    deduplicated = docs_with_id.groupBy("doc_id").agg(max_row).select("row.*")
    return materialize(deduplicated).union(docs.filter("doc_id IS NULL"))


def _build_ranked_sets(
    docs: DataFrame, n: int, percent: int, bucket_bytes: int
) -> DataFrame:
    """Compute each document's set ``size`` and the sorted ``ranks`` of its shared n-grams.

    N-grams unique to one document would sort first and cannot be in any intersection, so they are
    only counted. Documents with identical sets have the same ``digest``.
    """
    if n < 1 or not 0 < percent <= 100:
        raise ValueError("n must be positive and percent between 1 and 100.")
    docs = docs.selectExpr("CAST(doc_id AS long)", "CAST(text AS string)")
    docs = _deduplicate_by_id(docs).filter("doc_id IS NOT NULL")
    corpus_bytes = total_bytes(docs)
    router = BucketRouter(
        bucket_count(docs.sparkSession, corpus_bytes, bucket_bytes),
        _NGRAM,
        _RANK,
        _SIZE,
    )
    hot = _find_hot_ngrams(docs, n, router.buckets, corpus_bytes / router.buckets)
    routed = docs.mapInArrow(
        partial(_route_ngrams, n=n, route=router, hot=hot), PACKED_RECORDS_SCHEMA
    )
    rank_bucket = partial(_rank_ngrams, route=router, hot=hot)
    ranked = router.deliver(
        router.deliver(routed).mapInArrow(rank_bucket, PACKED_RECORDS_SCHEMA)
    )
    schema = "doc_id long, size long, ranks array<long>, digest binary"
    return materialize(
        ranked.mapInArrow(partial(_assemble_sets, percent=percent), schema)
    )


def _deduplicate_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``class_id`` (lowest id with the same set) and one set per class."""
    digests = sets.select("doc_id", "size", "digest").filter("digest IS NOT NULL")
    class_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    singletons = sets.filter("digest IS NULL").selectExpr(
        "doc_id", "size", "doc_id AS class_id"
    )
    assigned = lookup(digests, class_ids, ["digest"], "inner", spread_by=_SALT)
    classes = materialize(assigned.drop("digest").unionByName(singletons))
    duplicates = classes.filter("doc_id != class_id")
    distinct_sets = (
        sets.filter("size(ranks) > 0").drop("digest").join(duplicates, "doc_id", "anti")
    )
    return classes, materialize(distinct_sets)


def _build_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Select each set's prefix, which must hold the rarest n-gram shared with any similar set."""
    prefix_len = f"CAST(size(ranks) - ({percent} * size + 99) DIV 100 + 1 AS int)"
    return sets.selectExpr(
        "doc_id",
        "size",
        "size(ranks) AS shared",
        f"slice(ranks, 1, {prefix_len}) AS prefix",
    )


def _build_postings(prefixes: DataFrame) -> DataFrame:
    """Explode to one row per prefix n-gram. ``rest`` counts the set's n-grams from that one on."""
    exploded = prefixes.selectExpr("*", "posexplode(prefix) AS (place, rank)")
    return exploded.withColumn("rest", expr("CAST(shared - place AS long)")).drop(
        "prefix", "shared", "place"
    )


def _filter_index_prefixes(postings: DataFrame, percent: int) -> DataFrame:
    """Filter to the shorter index prefixes, which suffice for the smaller document of a pair."""
    return postings.filter(f"{100 + percent} * rest >= {2 * percent} * size")


def _candidate_filter(percent: int) -> Column:
    """Build the length and positional filter predicate for a posting and an ``other`` posting."""
    return expr(
        f"100 * least(size, other_size) >= {percent} * greatest(size, other_size) AND "
        f"{100 + percent} * least(rest, other_rest) >= {percent} * (size + other_size)"
    )


def _distinct_pairs(matches: DataFrame) -> DataFrame:
    """Deduplicate pairs, keeping the rank of the last matching prefix n-gram as ``met``."""
    pair = least("doc_id", "other").alias("a"), greatest("doc_id", "other").alias("b")
    return matches.groupBy(*pair).agg(F.max("rank").alias("met"))


def _best_candidate_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Pair each document with the candidate that is the centre for most of its prefix n-grams.

    An n-gram's centre is the document in whose sorted set it appears earliest.
    """
    centre = "struct(size - rest AS rarer, size AS other_size, doc_id AS other, rest AS other_rest)"
    centres = (
        _filter_index_prefixes(postings, percent)
        .groupBy("rank")
        .agg(expr(f"min({centre}) AS centre"))
    )
    matches = lookup(
        postings, centres.select("rank", "centre.*"), ["rank"], "inner", spread_by=_SALT
    )
    votes = (
        matches.filter(_candidate_filter(percent) & expr("doc_id != other"))
        .groupBy("doc_id", "other")
        .agg(count("*").alias("votes"), F.max("rank").alias("rank"))
    )
    best = votes.groupBy("doc_id").agg(expr("max(struct(votes, other, rank)) AS best"))
    return _distinct_pairs(best.select("doc_id", "best.*"))


def _cross_family_pairs(
    postings: DataFrame, percent: int, max_bytes: int | None = None
) -> DataFrame:
    """Return all pairs across ``family`` values that pass the length and positional filters.

    Each posting is first joined to a summary of every family containing its n-gram, then only to
    the members of families that can match. Pairs within a family are never generated. A large
    family can skew either side of the second join, so both sides are salted.
    """
    index = _filter_index_prefixes(postings, percent).selectExpr(
        "rank",
        "family AS target",
        "doc_id AS other",
        "size AS other_size",
        "rest AS other_rest",
    )
    family_stats = index.groupBy("rank", "target").agg(
        expr("min(other_size) AS smallest"),
        expr(f"max({100 + percent} * other_rest - {percent} * other_size) AS room"),
    )
    probes = lookup(postings, family_stats, ["rank"], "inner", spread_by=_SALT).filter(
        f"family != target AND smallest <= size AND room >= {percent} * size "
        f"AND {100 + percent} * rest >= {percent} * (size + smallest)"
    )
    probes = materialize(
        probes.select("rank", "target", "doc_id", "size", "rest"), max_bytes
    )
    matches = two_sided_salted_join(
        probes, index, ["rank", "target"], _SALT, "xxhash64(other)"
    )
    is_smaller = expr("other_size < size OR other_size = size AND other < doc_id")
    return _distinct_pairs(matches.filter(is_smaller & _candidate_filter(percent)))


def _overlap_bound(a: np.ndarray, b: np.ndarray, depth: int) -> int:
    """Return the suffix filter's upper bound on the overlap of two sorted arrays.

    Both are split recursively at the median of ``a``, as only values on the same side can match.
    """
    if not (depth and len(a) and len(b)):
        return min(len(a), len(b))
    mid = len(a) // 2
    low = b.searchsorted(a[mid])
    high = b.searchsorted(a[mid], "right")
    left_bound = _overlap_bound(a[:mid], b[:low], depth - 1)
    return left_bound + high - low + _overlap_bound(a[mid + 1 :], b[high:], depth - 1)


def _overlap(a: np.ndarray, b: np.ndarray, met: int, needed: int) -> int:
    """Return the intersection size, or 0 if the suffix filter shows it is below ``needed``."""
    i = a.searchsorted(met, "right")
    j = b.searchsorted(met, "right")
    prefix_overlap = len(np.intersect1d(a[:i], b[:j], assume_unique=True))
    if prefix_overlap + _overlap_bound(a[i:], b[j:], _SUFFIX_FILTER_DEPTH) < needed:
        return 0
    return prefix_overlap + len(np.intersect1d(a[i:], b[j:], assume_unique=True))


def _overlaps(
    a: pa.Array, b: pa.Array, met: pa.Array, needed: pa.Array
) -> list[pa.Array]:
    columns = (column.to_numpy(zero_copy_only=False) for column in (a, b, met, needed))
    return [pa.array(map(_overlap, *columns), pa.int64())]


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Filter materialized candidate pairs to those meeting the threshold, adding ``similarity``.

    The centre of a large family appears in many pairs, so the joins are salted to avoid skew.
    """
    joined = pairs
    for side in "ab":
        side_sets = sets.toDF(side, f"size_{side}", f"ranks_{side}")
        joined = lookup(
            joined, side_sets, [side], "inner", skewed_like=pairs, spread_by=_PAIR_SALT
        )
    min_overlap = expr(
        f"({percent} * (size_a + size_b) + {99 + percent}) DIV {100 + percent}"
    )
    inputs = [col("ranks_a"), col("ranks_b"), col("met"), min_overlap]
    overlaps = map_shards(joined, inputs, {"overlap": "long"}, _overlaps)
    return overlaps.filter(col("overlap") >= min_overlap).selectExpr(
        "a", "b", "overlap / (size_a + size_b - overlap) AS similarity"
    )


def _relabel(
    df: DataFrame,
    column: str,
    roots: DataFrame,
    skewed_like: DataFrame | None = None,
    spread_by: str = _SALT,
) -> DataFrame:
    """Replace each id in a possibly skewed column with its component root, if it has one."""
    joined = lookup(
        df, roots.toDF(column, "root"), [column], "left", skewed_like, spread_by
    )
    return joined.withColumn(column, coalesce("root", column)).drop("root")


def similar_pairs(
    docs: DataFrame, n: int = 5, percent: int = 80, bucket_bytes: int = 8 << 20
) -> tuple[DataFrame, DataFrame]:
    """Return all similar class pairs ``(a, b, similarity)`` and the ``(doc_id, class_id)`` mapping.

    A class groups documents with identical sets and is identified by its lowest id. Every two
    classes that are at least ``percent`` similar produce a pair with ``a < b``, so a family of near
    duplicates produces very many. Use ``similarity_components`` if only the groups are needed.
    """
    classes, sets = _deduplicate_sets(
        _build_ranked_sets(docs, n, percent, bucket_bytes)
    )
    postings = _build_postings(
        _build_prefixes(sets, percent).withColumn("family", col("doc_id"))
    )
    candidates = materialize(_cross_family_pairs(postings, percent))
    return _verify(candidates, sets, percent), classes.drop("size")


def similarity_components(
    docs: DataFrame, n: int = 5, percent: int = 80, bucket_bytes: int = 8 << 20
) -> DataFrame:
    """Cluster similar documents, returning ``(doc_id, n_shingles, component_id)``.

    ``component_id`` is the lowest id in the connected component, or null for rows with a null id.
    Each document is first compared only with its best candidate, which clusters near duplicates
    into families in linear work. The full join then runs only between families, so no edge that
    could change a component is lost. Each task counts the n-grams of ``bucket_bytes`` of text.
    """
    classes, sets = _deduplicate_sets(
        _build_ranked_sets(docs, n, percent, bucket_bytes)
    )
    prefixes = _build_prefixes(sets, percent)
    classes_bytes = estimate_size_bytes(classes)
    seed_pairs = materialize(
        _best_candidate_pairs(_build_postings(prefixes), percent), classes_bytes
    )
    families = connected_components(
        _verify(seed_pairs, sets, percent).select("a", "b"), classes_bytes
    )

    postings = _build_postings(
        _relabel(prefixes.selectExpr("*", "doc_id AS family"), "family", families)
    )
    cross_pairs = _cross_family_pairs(postings, percent, estimate_size_bytes(sets))
    new_pairs = materialize(
        cross_pairs.join(seed_pairs, ["a", "b"], "anti"), estimate_size_bytes(sets)
    )
    cross_edges = _verify(new_pairs, sets, percent).select("a", "b")
    for side in "ab":
        cross_edges = _relabel(cross_edges, side, families, new_pairs, _PAIR_SALT)
    merged_families = connected_components(cross_edges, classes_bytes)

    labelled = _relabel(
        _relabel(classes, "class_id", families), "class_id", merged_families
    )
    null_id_docs = _with_ngrams(
        docs.filter("doc_id IS NULL").selectExpr("CAST(text AS string)"), n
    )
    return labelled.selectExpr(
        "doc_id", "size AS n_shingles", "class_id AS component_id"
    ).union(null_id_docs.selectExpr("NULL", "size(ngrams)", "NULL"))


def keep_one_per_component(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Deduplicate to one row per component, keeping the lowest id and all rows with a null id."""
    docs = _deduplicate_by_id(docs)
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    duplicates = similarity_components(docs_with_id, n, percent).filter(
        "doc_id != component_id"
    )
    duplicate_ids = materialize(duplicates.select("doc_id")).hint("shuffle_hash")
    # Exclude null ids from the join, where they would all be shuffled to one partition.
    return docs_with_id.join(
        duplicate_ids, docs_with_id.doc_id == duplicate_ids.doc_id, "anti"
    ).union(docs.filter("doc_id IS NULL"))
