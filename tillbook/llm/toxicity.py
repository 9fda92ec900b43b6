"""Bag-of-subwords toxicity classifier (Joulin et al., "Bag of Tricks", 2016).

A text's words and their character n-grams are hashed into an embedding table. The embeddings are
averaged and fed to a linear softmax classifier. An unseen misspelling shares most of its n-grams
with the original word, so it gets a similar score.

Toxicity depends on a few words, while most subwords are rare enough to overfit. Only subwords
significantly associated with toxic texts therefore get an embedding; the others stay zero.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.llm.arrays import HASH_MULTIPLIER, run_start_mask, to_bytes_list, runs
from tillbook.llm.labelled import sample_labelled_docs
from tillbook.llm.shards import map_shards, split_into_shards, sanitize_text
from tillbook.llm.words import NON_ALPHANUMERIC, split_words

_SHORTEST, _LONGEST = 3, 6
_TABLE_BITS = 21
# Smoothing term added to the subword count when averaging, to stabilize very short texts.
_PADDING = 200
# Minimum G statistic (association with the label) for a subword to get an embedding.
_MIN_SIGNIFICANCE_SCORE = 16.0
_WEIGHT_DECAY = 1e-6


def _hash_subwords(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(word IDs, hash slots)`` for whole words and for each n-gram size of ``<word>``."""
    delimited = b"".join(
        [b"<%b>" % word for word in to_bytes_list(vocabulary)]
    ).decode()
    code_points = np.frombuffer(
        delimited.lower().encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    starts, sizes = runs(code_points == ord("<"))
    word_ids = np.repeat(np.arange(len(starts), dtype=np.int32), sizes)
    shift = np.uint64(64 - _TABLE_BITS)
    hashes = code_points * HASH_MULTIPLIER
    for n in range(2, _LONGEST + 1):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> np.uint64(29) ^ code_points[n - 1 :]
        ) * HASH_MULTIPLIER
        in_word = word_ids[: len(hashes)] == word_ids[n - 1 :]
        if n == _SHORTEST:
            word_hashes = np.add.reduceat(hashes * in_word, starts) * HASH_MULTIPLIER
            yield word_ids[starts], (word_hashes >> shift).astype(np.int32)
        if n >= _SHORTEST:
            yield word_ids[: len(hashes)][in_word], (hashes[in_word] >> shift).astype(
                np.int32
            )


class _Bags:
    """Subword frequencies per text, as two sparse factors: text-by-word and word-by-slot."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts, NON_ALPHANUMERIC)
        self.n_texts = len(texts)
        self.n_words = len(words.vocabulary)
        self.owner, self.slot = map(
            np.concatenate, zip(*_hash_subwords(words.vocabulary))
        )
        self.text = np.repeat(
            np.arange(len(texts), dtype=np.int32), np.diff(words.offsets)
        )
        self.word = words.codes
        subword_counts = np.bincount(self.owner, minlength=self.n_words)[self.word]
        self.size = np.bincount(self.text, subword_counts, self.n_texts) + _PADDING

    def average(self, slot_values: np.ndarray) -> np.ndarray:
        """Return the smoothed mean of ``slot_values`` over each text's subwords."""
        per_word = np.bincount(self.owner, slot_values[self.slot], self.n_words)
        return np.bincount(self.text, per_word[self.word], self.n_texts) / self.size

    def spread(self, text_values: np.ndarray, n_slots: int) -> np.ndarray:
        """Distribute each text's value over its slots (the transpose of ``average``)."""
        per_word = np.bincount(
            self.word, (text_values / self.size)[self.text], self.n_words
        )
        return np.bincount(self.slot, per_word[self.owner], n_slots)

    def sightings(self, text_mask: np.ndarray) -> np.ndarray:
        """Count each slot's occurrences in the selected texts, deduplicating words per text."""
        pairs = np.sort(
            (self.text.astype(np.int64) << 32 | self.word)[text_mask[self.text]]
        )
        per_word = np.bincount(
            pairs[run_start_mask(pairs)] & 0xFFFFFFFF, minlength=self.n_words
        )
        return np.bincount(self.slot, per_word[self.owner], 1 << _TABLE_BITS)

    def narrowed(self, slot_to_row: np.ndarray) -> "_Bags":
        """Remap slots in place to rows of a smaller table, dropping those mapped to -1."""
        rows = slot_to_row[self.slot]
        self.owner, self.slot = self.owner[rows >= 0], rows[rows >= 0]
        has_slots = np.bincount(self.owner, minlength=self.n_words)[self.word] > 0
        self.text, self.word = self.text[has_slots], self.word[has_slots]
        return self


def _build_slot_index(slots: np.ndarray) -> np.ndarray:
    slot_to_row = np.full(1 << _TABLE_BITS, -1, np.int32)
    slot_to_row[slots] = np.arange(len(slots))
    return slot_to_row


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class ToxicityModel(NamedTuple):
    """Model parameters. ``vectors[i]`` is the embedding of ``slots[i]``; other slots are zero."""

    slots: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def classify(self, bags: _Bags) -> np.ndarray:
        """Return class probabilities. Projecting before averaging is equivalent and cheaper."""
        logits = [
            bags.average(slot_logits) for slot_logits in (self.vectors @ self.weights).T
        ]
        return _softmax(np.column_stack(logits) + self.bias)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return self.classify(_Bags(texts).narrowed(_build_slot_index(self.slots)))[:, 1]


def _select_toxic_slots(shards: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots significantly overrepresented in toxic texts and their log odds ratios."""
    counts = np.zeros((2, 1 << _TABLE_BITS), np.float32)
    for shard in shards:
        bags = _Bags(shard["text"])
        for label in (0, 1):
            counts[label] += bags.sightings(shard["label"].to_numpy() == label)
    totals = counts.sum(axis=1, keepdims=True) + 1
    slots = np.flatnonzero(counts[1])
    counts = counts[:, slots] + totals / totals.sum()
    pmi = np.log(counts / counts.sum(axis=0) * totals.sum() / totals)
    log_odds = pmi[1] - pmi[0]
    is_selected = (2 * (counts * pmi).sum(axis=0) >= _MIN_SIGNIFICANCE_SCORE) & (
        log_odds > 0
    )
    return slots[is_selected], log_odds[is_selected]


def _fit(
    sample: pa.Table, dimensions: int, epochs: int, learning_rate: float
) -> ToxicityModel:
    """Jointly train embeddings, weights and bias on cross-entropy loss with full-batch Adam."""
    shards = list(split_into_shards(sample.to_batches(), "text"))
    labels = sample["label"].to_numpy()
    slots, log_odds = _select_toxic_slots(shards)
    log_prior = np.log(np.bincount(labels, minlength=2) + [1.0, 0.5])
    weights = np.random.default_rng(0).normal(size=(dimensions, 2))
    model = ToxicityModel(slots, np.zeros((len(slots), dimensions)), weights, log_prior)
    slot_to_row = _build_slot_index(slots)
    batches = [
        (_Bags(s["text"]).narrowed(slot_to_row), np.eye(2)[s["label"].to_numpy()])
        for s in shards
    ]

    # Subwords with higher log odds ratios get larger steps and less weight decay.
    slot_scale = log_odds[:, None].astype(float)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model[1:]] for _ in range(2)
    )
    for epoch in range(1, epochs + 1):
        slot_grad = np.zeros((len(slots), 2))
        bias_grad = np.zeros(2)
        for bags, targets in batches:
            error = (model.classify(bags) - targets) / len(labels)
            slot_grad += np.outer(bags.spread(error[:, 1], len(slots)), [-1, 1])
            bias_grad += error.sum(axis=0)
        gradients = (
            slot_grad @ model.weights.T + _WEIGHT_DECAY * model.vectors / slot_scale**2,
            model.vectors.T @ slot_grad + _WEIGHT_DECAY * model.weights,
            bias_grad,
        )
        for param, gradient, m, v, step_size in zip(
            model[1:],
            gradients,
            first_moments,
            second_moments,
            (learning_rate * slot_scale, learning_rate, learning_rate),
        ):
            m += 0.1 * (gradient - m)
            v += 0.1 * (gradient**2 - v)
            bias_correction = 1 - 0.9**epoch
            lr_decay = 1 - (epoch - 1) / epochs
            param -= (
                lr_decay
                * step_size
                * m
                / bias_correction
                / (np.sqrt(v / bias_correction) + 1e-12)
            )
    return model


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 16_000,
    max_bytes: int = 64 << 20,
    dimensions: int = 8,
    epochs: int = 60,
    learning_rate: float = 0.3,
) -> ToxicityModel:
    """Fit a model of ``labels.toxic`` on at most ``max_rows`` documents and ``max_bytes`` of text.

    Text is the only input feature. Without toxic examples, every text scores below 0.5.
    """
    sample = (
        sample_labelled_docs(docs, labels, "toxic", max_rows, max_bytes)
        .toArrow()
        .sort_by("draw")
    )
    return _fit(sample, dimensions, epochs, learning_rate)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= threshold``.

    Texts with no words are scored from the model's bias alone.
    """
    scored = map_shards(
        docs,
        [sanitize_text()],
        {"score": "double"},
        lambda texts: [pa.array(model.scores(texts))],
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
