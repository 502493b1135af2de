"""Test the GRU's gradients and likelihoods, the exact counts of the unigram baseline, and held-out quality."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_DOCUMENTS, EDGE_CASE_TEXTS, make_documents
from tests.support import collect_tuples
from wearwatch.llm import queries
from wearwatch.llm.arrays import sizes_to_offsets
from wearwatch.llm.gru import END_SYMBOL, Architecture, Network
from wearwatch.llm.language_model import (
    LanguageModelSettings,
    score_with_language_model,
)
from wearwatch.llm.vocabulary import FREQUENT_TOKEN_BYTES, Vocabulary

TINY_ARCHITECTURE = Architecture(hidden=3, embedding=2, classes=2, members=3)
COUNT_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")


@pytest.fixture
def network():
    return Network(
        TINY_ARCHITECTURE,
        np.random.default_rng(0).normal(0, 0.7, len(Network(TINY_ARCHITECTURE).flat)),
    )


def compute_log_likelihoods(network, texts):
    return network.log_likelihoods(
        np.concatenate(texts).astype(np.uint16), sizes_to_offsets(list(map(len, texts)))
    )


def reference_log_likelihood(network, symbols):
    """Compute the log-likelihood one token at a time using the standard GRU equations."""
    state = np.zeros(TINY_ARCHITECTURE.hidden)
    prev_symbol = END_SYMBOL
    total = 0.0
    for symbol in symbols:
        input_proj = (
            network.input_weights @ network.embeddings[prev_symbol]
            + network.input_bias[:, 0]
        ).reshape(3, -1)
        hidden_proj = (network.recurrent_weights @ state).reshape(3, -1)
        update, reset = 1 / (1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2])))
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(symbol, TINY_ARCHITECTURE.members)
        class_scores = np.exp(network.class_weights @ state + network.class_bias[:, 0])
        member_scores = np.exp(
            network.member_weights[class_id] @ state
            + network.member_bias[class_id, :, 0]
        )
        total += np.log(
            class_scores[class_id]
            / class_scores.sum()
            * member_scores[member_id]
            / member_scores.sum()
        )
        prev_symbol = symbol
    return total


def test_hidden_state_carries_across_windows_within_a_document(network):
    rng = np.random.default_rng(1)
    texts = [
        [*rng.integers(1, 6, length), END_SYMBOL]
        for length in [0, 9000, *rng.integers(0, 40, 600)]
    ]

    np.testing.assert_allclose(
        compute_log_likelihoods(network, texts),
        [reference_log_likelihood(network, text) for text in texts],
    )


def test_factored_softmax_sums_to_one(network):
    log_probs = [
        compute_log_likelihoods(network, [[3, 1, symbol], [END_SYMBOL]])[0]
        for symbol in range(TINY_ARCHITECTURE.symbols)
    ]

    assert np.logaddexp.reduce(log_probs) == pytest.approx(
        compute_log_likelihoods(network, [[3, 1], [END_SYMBOL]])[0]
    )


def test_gradient_matches_finite_differences(network):
    texts = [[2, 5, END_SYMBOL], [1, END_SYMBOL], [4, 3, 3, 1, END_SYMBOL]]
    stream = np.concatenate(texts)
    inputs = np.roll(stream, 1).reshape(2, 5).T
    targets = stream.reshape(2, 5).T

    gradient, _ = network.gradient(
        inputs, targets, np.zeros((TINY_ARCHITECTURE.hidden, 2))
    )

    def loss(weights):
        return -compute_log_likelihoods(
            Network(TINY_ARCHITECTURE, weights), texts
        ).sum() / len(stream)

    expected = [
        (loss(network.flat + step) - loss(network.flat - step)) / 2e-6
        for step in 1e-6 * np.eye(len(gradient))
    ]
    np.testing.assert_allclose(gradient, expected, atol=1e-7)


def test_sample_base_scores_are_exact_and_network_outperforms_baseline(
    spark, sample_dir, sample_texts
):
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in sample_texts]

    scores = (
        queries.language_model_scores(spark, sample_dir)
        .toPandas()
        .set_index("doc_id")
        .loc[list(sample_texts)]
    )

    assert list(scores.held_out) == held_out
    np.testing.assert_allclose(
        scores[list(COUNT_COLUMNS)],
        brute_force.compute_unigram_scores(list(sample_texts.values()), held_out),
    )
    assert (
        scores.base_score[held_out].sum() < scores.score[held_out].sum()
        and (scores.score < 0).all()
    )


def test_model_averaged_across_shards_learns_word_order(spark):
    phrase = "one two three four five six seven eight "
    shuffled = " ".join(np.random.default_rng(0).permutation(phrase.split() * 5))
    docs = make_documents(
        spark,
        [
            (-1, phrase * 5),
            (-2, shuffled),
            *((doc_id, phrase * 5) for doc_id in range(600)),
        ],
    )

    scored = score_with_language_model(
        docs, col("doc_id") < 0, LanguageModelSettings(shard_tokens=2000)
    )

    shuffled_row, ordered_row = scored.where("held_out").orderBy("doc_id").collect()
    assert ordered_row.base_score == pytest.approx(shuffled_row.base_score)
    assert ordered_row.score > -5 and shuffled_row.score < shuffled_row.base_score


@pytest.mark.parametrize("frequent_bytes", [0, 2000, 1 << 20])
def test_edge_case_counts_are_exact_for_any_broadcast_vocabulary_size(
    large_spark, odd_documents, frequent_bytes
):
    large_spark.conf.set(FREQUENT_TOKEN_BYTES.key, frequent_bytes)
    docs = large_spark.createDataFrame(odd_documents.toArrow())

    scored = score_with_language_model(docs, col("doc_id").isin(7, -10)).collect()

    expected = brute_force.compute_unigram_scores(
        EDGE_CASE_TEXTS, [doc_id in (7, -10) for doc_id, _, _ in EDGE_CASE_DOCUMENTS]
    )
    np.testing.assert_allclose(
        sorted(tuple(row[name] for name in COUNT_COLUMNS) for row in scored),
        sorted(expected),
    )
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _, _ in EDGE_CASE_DOCUMENTS
    )
    assert all(-np.inf < row.score < 0 for row in scored)


def test_symbol_masses_equal_smoothed_word_counts(spark):
    docs = make_documents(spark, [(1, "a a a b b c d"), (2, "A e")]).withColumn(
        "held_out", lit(False)
    )

    vocabulary = Vocabulary.count(docs, symbols=6)

    assert vocabulary.own_words == [b"a", b"b"] and list(vocabulary.masses[:3]) == [
        3,
        5,
        3,
    ]
    assert vocabulary.masses[3:].sum() == 3 * 2 + 3


def test_handles_empty_training_set_and_empty_input(spark, no_documents):
    untrained = score_with_language_model(
        make_documents(spark, [(1, "a b"), (2, None)]), lit(True)
    )

    assert sorted(collect_tuples(untrained, *COUNT_COLUMNS)) == [
        (1, 0, 0, 0),
        (3, 0, 0, 0),
    ]
    assert score_with_language_model(no_documents, lit(False)).collect() == []
