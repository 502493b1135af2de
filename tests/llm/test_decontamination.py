"""Test that winnowing finds exactly the same matches as a brute-force lookup of every window."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import load, collect_tuples
from wearwatch.functions.frames import create_local_df
from wearwatch.llm import decontamination, queries
from wearwatch.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    select_fingerprints,
)


def make_benchmark(spark, items):
    return with_conflicting_columns(
        create_local_df(spark, items, "item_id long, text string")
    )


def test_sample_overlap_matches_brute_force(spark, sample_dir, sample_texts):
    items = load(sample_dir, "benchmark")[["item_id", "text"]].values.tolist()
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, ids) in zip(
            sample_texts,
            brute_force.compute_contamination(sample_texts.values(), items),
        )
    ]

    assert sorted(
        collect_tuples(queries.benchmark_overlap(spark, sample_dir))
    ) == sorted(expected)
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize(("window", "gram"), [(10, 5), (10, 1), (7, 7)])
def test_matches_brute_force_with_small_vocabulary_and_varied_item_lengths(
    large_spark, window, gram
):
    rng = random.Random(window)

    def make_text(length):
        return "".join(
            rng.choice(["a", "A", "bé"]) + rng.choice([" ", ", ", "_"])
            for _ in range(length)
        )

    texts = [make_text(rng.randrange(60)) for _ in range(150)] + [
        "c",
        "x c d x",
        "a " * 30,
    ]
    items = list(
        enumerate(
            [*map(make_text, [6, 7, 8, 9, 10, 11, 25, 25]), "c", "c-d", "a " * 12]
        )
    )

    result = find_contamination(
        make_documents(large_spark, enumerate(texts)),
        make_benchmark(large_spark, items),
        window,
        gram,
    )

    actual = [
        (row.n_words, row.n_hit, set(row.item_ids))
        for row in result.orderBy("doc_id").collect()
    ]
    assert actual == brute_force.compute_contamination(texts, items, window)


def test_nine_word_overlap_is_ignored_and_spans_are_relative_to_document_start(spark):
    item = prose(1, 30).split()
    texts = [" ".join(item[3:12]), " ".join(["x", "y", *item[3:15], "z", *item[20:]])]

    result = find_contamination(
        make_documents(spark, enumerate(texts)).coalesce(1),
        make_benchmark(spark, [(7, " ".join(item))]),
    )

    assert sorted(collect_tuples(result, "doc_id", "spans")) == [
        (0, []),
        (1, [(2, 14), (15, 25)]),
    ]


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_documents):
    items = [
        (1, None),
        (2, "?!"),
        (3, "one"),
        (3, "one"),
        (None, prose(2, 20)),
        (4, prose(4, 12)),
        (4, "SAME line"),
    ]
    items += [
        (5, " ".join(prose(3, 60_000).split()[-15:])),
        (6, prose(1, 10)),
        (7, "the the"),
    ]
    expected = list(
        zip(
            [row[0] for row in EDGE_CASE_DOCUMENTS],
            brute_force.compute_contamination(EDGE_CASE_TEXTS, items),
        )
    )

    result = find_contamination(odd_documents, make_benchmark(spark, items)).collect()
    clean_df = drop_contaminated(odd_documents, make_benchmark(spark, items))

    actual = Counter(
        (row.doc_id, row.n_words, row.n_hit, frozenset(row.item_ids)) for row in result
    )
    assert actual == Counter(
        (doc_id, n_words, n_hit, frozenset(ids))
        for doc_id, (n_words, n_hit, ids) in expected
    )
    assert Counter(collect_tuples(clean_df, "doc_id")) == Counter(
        (doc_id,) for doc_id, (_, n_hit, _) in expected if not n_hit
    )
    assert clean_df.dtypes == odd_documents.dtypes


def test_handles_empty_tables(spark, odd_documents, no_documents):
    assert drop_contaminated(odd_documents, make_benchmark(spark, [])).count() == len(
        EDGE_CASE_DOCUMENTS
    )
    assert (
        find_contamination(no_documents, make_benchmark(spark, [(1, "a")])).collect()
        == []
    )


def test_winnowing_covers_every_window_at_expected_density():
    hashes = np.random.default_rng(0).integers(0, 1 << 63, 5000, np.uint64)

    positions, _ = select_fingerprints(hashes, np.zeros(5000, int), window=10, gram=5)

    assert np.diff(positions).max() <= 6 and len(positions) / 5000 == pytest.approx(
        2 / 7, abs=0.02
    )


def test_drops_exactly_the_documents_containing_a_widely_shared_passage(large_spark):
    passage = prose(0, 14)
    items = make_benchmark(
        large_spark,
        [(item_id, f"{passage} {prose(item_id, 12)}") for item_id in range(1000, 1300)],
    )
    texts = [
        (doc_id, f"{prose(doc_id, 20)} {'' if doc_id % 3 else passage}")
        for doc_id in range(1, 301)
    ]

    clean_df = drop_contaminated(make_documents(large_spark, texts), items)

    assert sorted(collect_tuples(clean_df, "doc_id", "text")) == [
        (doc_id, text) for doc_id, text in texts if doc_id % 3
    ]


def test_item_lists_are_deduplicated_across_documents_sharing_a_passage(
    large_spark, monkeypatch
):
    original = decontamination._spans_and_items
    tables = []
    monkeypatch.setattr(
        decontamination,
        "_spans_and_items",
        lambda *args: tables.extend(original(*args)) or tables,
    )
    passage = prose(0, 14)
    ids = list(range(1000, 1100))
    items = [
        *((item_id, f"{passage} i{item_id}") for item_id in ids),
        (7, "short item"),
    ]
    texts = [
        *((doc_id, f"d{doc_id} {passage}") for doc_id in range(100)),
        (100, f"{passage} short item"),
    ]

    result = find_contamination(
        make_documents(large_spark, texts + [(None, passage)] * 60),
        make_benchmark(large_spark, items),
    )

    expected = [(doc_id, 14, *ids) for doc_id in [*range(100), *[None] * 60]] + [
        (100, 16, 7, *ids)
    ]
    assert Counter(
        (row.doc_id, row.n_hit, *row.item_ids) for row in result.collect()
    ) == Counter(expected)
    assert [table.count() for table in tables] == [102, 2]
