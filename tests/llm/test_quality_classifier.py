"""Tests for quality classifier training, held-out accuracy and full-text scoring."""

import zlib
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_documents, prose
from tests.support import load, collect_tuples
from wearwatch.functions.frames import create_local_df
from wearwatch.llm import corpus, quality_classifier, queries
from wearwatch.llm.quality_classifier import ClassifierSettings, SubwordClassifier


def junk(seed, words):
    """Generate synthetic, deliberately corrupted text."""
    return prose(seed, words).replace(" ", "$$$ ")


def make_labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (doc_id, (prose if doc_id % 2 else junk)(doc_id, 50)) for doc_id in range(100)
    ]
    return make_documents(spark, rows), make_labels(
        spark, [(doc_id, doc_id % 2) for doc_id in range(100)]
    )


@pytest.fixture(scope="module")
def classifier(examples):
    return SubwordClassifier.train(*examples)


def test_predicts_held_out_sample_labels(spark, sample_dir, sample_texts):
    scored = queries.quality_scores(spark, sample_dir).toPandas()

    assert (
        sorted(scored.doc_id) == sorted(sample_texts)
        and scored.score.between(0, 1).all()
    )
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    assert list(scored.predicted) == list(scored.score >= 0.3)
    held_out = scored[scored.held_out].merge(load(sample_dir, "labels"))
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9
    assert not set(held_out.doc_id) & set(
        corpus.read_training_labels(spark, sample_dir).toPandas().doc_id
    )


def test_scoring_handles_out_of_vocabulary_words_and_does_not_truncate(
    spark, classifier
):
    texts = [
        "the w123456 the w654321",
        "new$$$ words$$$",
        f"{prose(0, 2000)} {junk(1, 40_000)}",
    ]

    filtered_df = classifier.keep(make_documents(spark, enumerate(texts)), 0.3)

    assert collect_tuples(filtered_df, "doc_id") == [(0,)]


def test_score_depends_only_on_text(spark, classifier, odd_documents):
    scores = collect_tuples(
        classifier.score(odd_documents.coalesce(1)), "text", "score"
    )

    repartitioned_df = make_documents(
        spark, [(0, text, "other") for _, text, _ in EDGE_CASE_DOCUMENTS]
    ).repartition(5)
    assert dict(scores) == pytest.approx(
        dict(collect_tuples(classifier.score(repartitioned_df), "text", "score"))
    )
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[None] == dict(scores)[""]
    assert classifier.keep(odd_documents, 0).collect() == odd_documents.collect()


def test_training_ignores_partitioning_duplicates_and_invalid_labels(
    spark, examples, classifier
):
    docs, labels = examples
    extra_docs = make_documents(
        spark, [(200, "disputed"), (201, "unlabelled"), (None, "no id")]
    )
    extra_labels = make_labels(
        spark, [(200, 0), (200, 1), (201, None), (201, 7), (None, 1), (999, 1)]
    )

    retrained = SubwordClassifier.train(
        docs.union(docs).union(extra_docs).repartition(5), labels.union(extra_labels)
    )

    np.testing.assert_array_equal(retrained.embeddings, classifier.embeddings)


def test_training_sample_respects_row_and_byte_limits(examples):
    assert (
        len(
            quality_classifier._sample_examples(
                *examples, ClassifierSettings(max_examples=7)
            )
        )
        == 7
    )
    texts = quality_classifier._sample_examples(
        *examples, ClassifierSettings(max_example_bytes=2000)
    )["text"].to_pylist()
    assert 1500 < sum(map(len, texts)) <= 2000


def test_training_handles_edge_cases_and_empty_input(
    spark, odd_documents, no_documents
):
    labels = make_labels(spark, [(doc_id, doc_id % 2) for doc_id in range(-10, 10)])
    edge_case_model = SubwordClassifier.train(
        odd_documents, labels, ClassifierSettings(min_updates=100)
    )
    untrained_model = SubwordClassifier.train(no_documents, labels)

    assert edge_case_model.score(odd_documents).where(
        "score BETWEEN 0 AND 1"
    ).count() == len(EDGE_CASE_DOCUMENTS)
    assert set(collect_tuples(untrained_model.score(odd_documents), "score")) == {
        (0.5,)
    }
    assert untrained_model.score(no_documents).collect() == []


@pytest.mark.parametrize("stretch", [1, 2, 7, 64])
def test_features_are_independent_of_chunk_size(stretch):
    texts = pa.array([prose(1, 40), None, "", "a", junk(2, 10), "é😀" * 50])

    def extract_sorted_features():
        features = list(
            quality_classifier._extract_features(texts, ClassifierSettings())
        )
        buckets_per_text = zip(
            *(np.split(buckets, bounds[1:-1]) for buckets, bounds in features),
            strict=True,
        )
        return [sorted(np.concatenate(parts)) for parts in buckets_per_text]

    expected = extract_sorted_features()
    with mock.patch.object(quality_classifier, "_STRETCH_CHARS", stretch):
        assert extract_sorted_features() == expected
