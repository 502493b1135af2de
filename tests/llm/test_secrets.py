"""Tests for pattern-based and entropy-based secret detection, false positives and redaction.

All credentials in this module are fake test data.
"""

import hashlib
import math
import random
import string
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents
from tests.support import collect_tuples
from wearwatch.llm import queries
from wearwatch.llm.secrets import (
    CharacterClass,
    SecretScanner,
    find_secrets,
    redact_secrets,
    window_entropies,
)

RANDOM_KEY = "q7ZrT2mXv9LcB4wNe8HsK1dYg6Pj"


def test_sample_findings_match_reference(spark, sample_dir, sample_texts):
    expected = []
    for doc_id, text in sample_texts.items():
        spans = brute_force.known_secrets(text)
        counts = Counter(kind for kind, _, _ in spans)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                counts["assign"],
                counts["access"],
                counts["hex"],
                digest,
                serialized,
            )
        )

    assert sorted(collect_tuples(queries.secret_findings(spark, sample_dir))) == sorted(
        expected
    )


def test_patterns_match_reference_for_random_order_and_boundary_lengths():
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "toKen",
        " = ",
        ":",
        "'",
        "abcd",
        "xyz",
        " ",
        "😀",
        "AKIA",
        "Z9Z9Z9",
    ]
    fragments += ["0123456789abcde", "f"]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=12))
        assert SecretScanner(classes=()).spans(text) == brute_force.known_secrets(text)


def test_incremental_entropy_matches_per_window_recomputation():
    text = "".join(random.Random(1).choices("aaaabbc123XYZ", k=500))
    windows = [Counter(text[start : start + 20]) for start in range(481)]

    expected = [
        -sum(count / 20 * math.log2(count / 20) for count in window.values())
        for window in windows
    ]
    assert list(window_entropies(text, 20)) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("alphabet", "kind"),
    [
        ("0123456789ABCDEF", "entropy_hex"),
        (string.ascii_uppercase + "234567", "entropy_base32"),
        (string.ascii_letters + string.digits + "+/", "entropy_base64"),
    ],
)
def test_entropy_detection_has_high_recall_for_each_character_class(alphabet, kind):
    rng = random.Random(2)
    findings = [
        SecretScanner().spans(f"é {''.join(rng.choices(alphabet, k=40))}.")
        for _ in range(1000)
    ]

    assert findings.count([(kind, 2, 42)]) >= 970


def test_sliding_window_detects_key_in_low_entropy_string():
    padded = "z0" * 150 + RANDOM_KEY + "z0" * 150

    assert SecretScanner().spans(padded) == [("entropy_base64", 0, len(padded))]


@pytest.mark.parametrize(
    "text",
    [
        "3f2b8c1e-9d4a-47e6-b5a0-c71d2e8f6a94",
        "QuickBrownFoxJumpsOverLazyDog",
        "org/wiki/2024/quick-brown_fox/jumps",
        "abcdefghijklmnopqrstuvwxyz",
        f"{RANDOM_KEY}EXAMPLE",
    ],
)
def test_allow_list_suppresses_false_positives(text):
    catch_all = [CharacterClass("any", ".", 20, 3.5)]

    assert (
        SecretScanner(classes=catch_all).spans(text)
        == []
        != SecretScanner(classes=catch_all, allow_list=()).spans(text)
    )


def test_redaction_merges_overlapping_spans_and_removes_all_secrets(spark):
    texts = [
        f'😀 token = "{"ab12" * 10}" and {RANDOM_KEY}, AKIAEXAMPLEEXAMPLE',
        "clean",
        None,
    ]
    df = make_documents(spark, enumerate(texts)).withColumn(
        "n_chars", lit(-1).cast("long")
    )

    redacted_df = redact_secrets(df, marker="<X>", length_column="n_chars")

    assert collect_tuples(redacted_df, "text", "n_chars") == [
        ('😀 <X>" and <X>, <X>', 19),
        ("clean", -1),
        (None, -1),
    ]
    assert (
        collect_tuples(find_secrets(redacted_df), "secrets") == [([],)] * 3
        and redacted_df.dtypes == df.dtypes
    )


def test_finds_no_secrets_in_edge_cases_or_empty_input(odd_documents, no_documents):
    assert collect_tuples(find_secrets(odd_documents), "secrets") == [([],)] * len(
        EDGE_CASE_TEXTS
    )
    assert redact_secrets(odd_documents).collect() == odd_documents.collect()
    assert find_secrets(no_documents).collect() == []
