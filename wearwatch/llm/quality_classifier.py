"""Text classification with supervised subword embeddings.

Words and their character n-grams are hashed into an embedding table. A text is represented by the mean of its
embeddings, which a softmax layer maps to probabilities for labels 0 and 1. Both layers are trained with stochastic
gradient descent on a bounded sample of labelled texts. Scoring is a single pass over the corpus with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from wearwatch.functions.frames import create_local_df
from wearwatch.llm.arrays import (
    sizes_to_offsets,
    make_text_udf,
    segment_positions,
    segment_sums,
    slice_by_size,
)
from wearwatch.llm.rows import document_key
from wearwatch.llm.words import WHITESPACE_TABLE, Words, to_code_points, to_utf8_bytes
from wearwatch.runtime.scratch import materialize
from wearwatch.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_TRAINING_SLICE_BYTES = 1 << 18
# N-grams use many times the memory of their text, so they are generated in chunks of this many characters.
_STRETCH_CHARS = 1 << 22
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class ClassifierSettings:
    """Model and training hyperparameters.

    The training sample is the first ``max_examples`` labelled texts, in seeded random order, that fit within
    ``max_example_bytes``. Texts are never truncated. Small samples get extra epochs to reach ``min_updates``.
    """

    bucket_bits: int = 18
    dimensions: int = 8
    gram_lengths: tuple[int, ...] = (3, 4)
    echo_words: int = 3
    max_examples: int = 6000
    max_example_bytes: int = 32 << 20
    epochs: int = 3
    min_updates: int = 6000
    learning_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """A trained model: ``embeddings`` per hash bucket, and the softmax layer's ``weights`` and ``bias`` per label."""

    settings: ClassifierSettings
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        settings: ClassifierSettings = ClassifierSettings(),
    ) -> SubwordClassifier:
        """Train on the documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

        Null IDs, other label values and IDs with conflicting labels are skipped. Duplicate rows count once. The
        model depends on the rows and the seed, not on row order or partitioning. With no examples, every score is 0.5.
        """
        examples = _sample_examples(documents, labels, settings)
        rng = np.random.default_rng(settings.seed)
        embeddings = np.zeros(
            (1 << settings.bucket_bits, settings.dimensions), np.float32
        )
        weights = rng.normal(
            0, settings.dimensions**-0.5, (2, settings.dimensions)
        ).astype(np.float32)
        bias = np.zeros(2, np.float32)
        epochs = max(
            settings.epochs, math.ceil(settings.min_updates / max(len(examples), 1))
        )
        example_order = np.concatenate(
            [rng.permutation(len(examples)) for _ in range(epochs)]
        )
        for step, (buckets, frequencies, label) in enumerate(
            _iter_feature_bags(examples, example_order, settings)
        ):
            vectors = embeddings.take(buckets, axis=0)
            mean = frequencies @ vectors
            logits = weights @ mean + bias
            error = np.exp(logits - np.logaddexp.reduce(logits))
            error[label] -= 1
            error *= settings.learning_rate * (1 - step / len(example_order))
            if len(buckets):
                # Normalize so that the step size of the mean embedding does not depend on the number of features.
                embeddings[buckets] = vectors - np.outer(
                    frequencies / (frequencies @ frequencies), error @ weights
                )
            weights -= np.outer(error, mean) / (1 + mean @ mean)
            bias -= error
        return cls(settings, embeddings, weights, bias)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, computed only from the full ``text``.

        A null or empty text maps to the zero vector, so its score depends only on the bias. Duplicate rows get the
        same score, empty input stays empty, and an existing ``score`` column is overwritten.
        """
        return documents.withColumn("score", self._chance(documents))

    def keep(self, documents: DataFrame, min_score: float) -> DataFrame:
        """Filter to rows that score at least ``min_score``, preserving all columns."""
        return documents.filter(self._chance(documents) >= min_score)

    def _chance(self, documents: DataFrame) -> Column:
        # Both layers are linear, so each bucket's embedding reduces to a scalar contribution to the logit difference.
        logit_diffs = self.embeddings @ (self.weights[1] - self.weights[0])
        broadcast_diffs = documents.sparkSession.sparkContext.broadcast(logit_diffs)
        settings = self.settings
        bias_diff = float(self.bias[1] - self.bias[0])

        def predict_proba(texts: pa.Array) -> pa.Array:
            totals = np.zeros(len(texts))
            counts = np.zeros(len(texts))
            for buckets, offsets in _extract_features(texts, settings):
                totals += segment_sums(
                    broadcast_diffs.value.take(buckets), offsets, np.float64
                )
                counts += np.diff(offsets)
            return pa.array(
                np.exp(-np.logaddexp(0, -(totals / np.maximum(counts, 1) + bias_diff)))
            )

        return make_text_udf(predict_proba, "double")("text")


def _sample_examples(
    documents: DataFrame, labels: DataFrame, settings: ClassifierSettings
) -> pa.Table:
    """Sample training examples by ID and size before collecting their ``text`` and ``label`` to the driver."""
    avg_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg(col("label").cast("int")).alias("label"))
    )
    labelled = avg_labels.filter("label IN (0, 1)").join(
        documents.select("doc_id").distinct(), "doc_id"
    )
    id_hash = xxhash64("doc_id", lit(settings.seed)).alias("turn")
    sample = (
        labelled.select("doc_id", col("label").cast("int"), id_hash)
        .orderBy("turn")
        .limit(settings.max_examples)
    )
    texts = documents.select(document_key("text").alias("key"), "doc_id", "text").join(
        broadcast(sample), "doc_id"
    )
    texts = materialize(texts.dropDuplicates(["key"]))

    keys = []
    remaining_bytes = settings.max_example_bytes
    sizes = texts.select("turn", "key", coalesce(octet_length("text"), lit(0)))
    for _, key, size in sizes.orderBy("turn", "key").take(settings.max_examples):
        if size <= remaining_bytes:
            keys.append([key])
            remaining_bytes -= size
    examples = texts.join(
        broadcast(create_local_df(documents.sparkSession, keys, "key string")), "key"
    )
    return examples.toArrow().sort_by([("turn", "ascending"), ("key", "ascending")])


def _extract_features(
    texts: pa.Array | pa.ChunkedArray, settings: ClassifierSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hash buckets and per-text offsets for words, word repetitions and character n-grams of each length.

    An n-gram lies within one word and may include the space on either side. Averaging word and n-gram features
    cannot detect repetition of unseen words, so a word that repeats one of the previous ``echo_words`` words also
    emits a special token for that distance.
    """
    words = Words.of(texts, WHITESPACE_TABLE)
    hashes = words.hashes()
    positions = segment_positions(words.counts)
    yield (hashes >> np.uint64(64 - settings.bucket_bits)).astype(
        np.uint32
    ), words.bounds
    for distance in range(1, settings.echo_words + 1):
        repeats = np.flatnonzero(
            (hashes == np.roll(hashes, distance)) & (positions >= distance)
        )
        yield np.full(len(repeats), distance, np.uint32), np.searchsorted(
            repeats, words.bounds
        )

    padded = [
        f" {text.translate(WHITESPACE_TABLE).decode(errors='replace')} "
        for text in to_utf8_bytes(texts)
    ]
    joined = "".join(padded)
    offsets = sizes_to_offsets([len(text) for text in padded])
    for chunk_start in range(0, len(joined), _STRETCH_CHARS):
        code_points = to_code_points(
            joined[
                chunk_start : chunk_start + _STRETCH_CHARS + max(settings.gram_lengths)
            ]
        )
        for hashes, is_valid in _hash_char_ngrams(code_points, settings.gram_lengths):
            starts = np.flatnonzero(is_valid[:_STRETCH_CHARS])
            yield hashes.take(starts) >> (32 - settings.bucket_bits), np.searchsorted(
                starts, offsets - chunk_start
            )


def _hash_char_ngrams(
    code_points: np.ndarray, lengths: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield the n-gram hash at every start position and a mask of the n-grams within one word."""
    in_word = code_points != _SPACE
    hashes = code_points * _HASH_MULTIPLIER
    is_valid = np.ones(len(code_points), bool)
    for length in range(2, max(lengths) + 1):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[length - 1 :]
        ) * _HASH_MULTIPLIER
        is_valid = is_valid[:-1] & (
            in_word[length - 2 : -1] if length > 2 else in_word[:-1] | in_word[1:]
        )
        if length in lengths:
            yield hashes, is_valid


def _iter_feature_bags(
    examples: pa.Table, turns: np.ndarray, settings: ClassifierSettings
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield the distinct buckets, their relative frequencies and the label for each example index in ``turns``.

    Features are several times larger than the texts, so they are computed on demand and not cached.
    """
    sizes = pc.binary_length(examples["text"]).fill_null(0).to_numpy() + 1
    for batch_slice in slice_by_size(sizes[turns], _TRAINING_SLICE_BYTES):
        batch = examples.take(turns[batch_slice])
        features = list(_extract_features(batch["text"], settings))
        for i, label in enumerate(batch["label"].to_pylist()):
            example_buckets = np.concatenate(
                [buckets[offsets[i] : offsets[i + 1]] for buckets, offsets in features]
            )
            buckets, counts = np.unique(example_buckets, return_counts=True)
            yield buckets, (counts / max(len(example_buckets), 1)).astype(
                np.float32
            ), label
