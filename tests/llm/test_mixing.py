"""Test that mixing reaches each source's target, samples documents without bias and is independent of partitioning."""

import re
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, spark_partition_id

from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_documents
from tests.support import get_executed_plan, collect_tuples
from wearwatch.functions.frames import create_local_df
from wearwatch.llm import mixing, queries
from wearwatch.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
)


def make_weights(spark, **weights):
    return create_local_df(spark, weights.items(), "source string, weight double")


def assert_on_target(plan):
    sources = sorted(
        {row.source for row in plan}, key=lambda source: (source is None, source)
    )
    rows_by_source = {
        source: [row for row in plan if row.source == source] for source in sources
    }
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    targets = brute_force.compute_mix_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    )
    for source, rows in rows_by_source.items():
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row["size"] for row in rows) / 2 + 1e-6
        )
    assert all(
        row.taken == row.copies * row["size"] and 0 <= row.copies <= 2 for row in plan
    )


def test_sample_sources_are_within_half_a_document_of_target(
    spark, sample_dir, sample_texts
):
    plan = queries.source_mix(spark, sample_dir).collect()

    sizes = {
        doc_id: len(brute_force.words(text)) for doc_id, text in sample_texts.items()
    }
    assert sorted((row.doc_id, row["size"]) for row in plan) == sorted(sizes.items())
    assert_on_target(plan)


def test_plan_includes_all_edge_case_rows_and_mix_matches_plan(odd_documents):
    weights = assign_cyclic_weights(odd_documents, (5, 2, 1))

    plan = plan_mix(odd_documents, weights).collect()
    mix = mix_documents(odd_documents, weights)

    sizes = Counter(
        (doc_id, len(brute_force.words(text)))
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    )
    assert Counter((row.doc_id, row["size"]) for row in plan) == sizes
    assert_on_target(plan)
    expected = Counter(
        (row.doc_id, row.source, copy + 1) for row in plan for copy in range(row.copies)
    )
    assert Counter(collect_tuples(mix, "doc_id", "source", "copy")) == expected
    assert sorted(mix.columns) == sorted(odd_documents.columns)


def test_deep_tree_sampling_is_independent_of_document_length_and_partitioning(
    spark, large_spark
):
    def build_plan(session, num_partitions):
        docs = session.range(0, 3000, numPartitions=num_partitions)
        docs = docs.selectExpr(
            "id AS doc_id",
            "repeat('w ', if(id % 2 = 0, 3, 40)) AS text",
            "'a' AS source",
        )
        return plan_mix(
            docs, make_weights(session, a=1.0), MixSettings(budget=0.3, fan_in=16)
        )

    plan = build_plan(spark, 2)

    sampling_rates = dict(collect_tuples(plan.groupBy("size").agg(avg("copies"))))
    assert sampling_rates == {
        3: pytest.approx(0.3, abs=0.04),
        40: pytest.approx(0.3, abs=0.01),
    }
    assert abs(plan.agg(F.sum("taken")).first()[0] - 0.3 * 1500 * 43) <= 20
    assert sorted(collect_tuples(plan)) == sorted(
        collect_tuples(build_plan(large_spark, 7))
    )


def test_many_duplicate_rows_are_rounded_individually_without_python_udfs(spark):
    docs = make_documents(spark, [(None, "two words")] * 9000 + [(1, "no weight", "b")])

    with mock.patch.object(
        mixing, "materialize", wraps=mixing.materialize
    ) as materialize_spy:
        plan = plan_mix(docs, make_weights(spark, a=1.0), MixSettings(budget=1.25))

    assert dict(collect_tuples(plan.groupBy("copies").count())) == {
        0: 1,
        1: 6749,
        2: 2251,
    }
    query_plans = [
        get_executed_plan(df)
        for df in (plan, *(call.args[0] for call in materialize_spy.call_args_list))
    ]
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(query_plans)
    )


def test_oversized_budget_is_capped_at_two_copies_per_document(spark):
    docs = make_documents(spark, [(1, "a b", "a"), (2, "c", "b")])

    plan = plan_mix(docs, make_weights(spark, a=9.0, b=1.0), MixSettings(budget=5))

    assert sorted(collect_tuples(plan, "doc_id", "target", "taken")) == [
        (1, 4, 4),
        (2, 2, 2),
    ]


def test_empty_input_returns_empty_mix(no_documents):
    assert (
        mix_documents(
            no_documents, assign_cyclic_weights(no_documents, (5, 2, 1))
        ).collect()
        == []
    )


def test_large_group_of_duplicate_rows_is_spread_across_partitions(large_spark):
    large_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = make_documents(
        large_spark,
        [(None, "all the same")] * 600
        + [(doc_id, "one of many") for doc_id in range(1200)],
    )
    settings = MixSettings(budget=2)

    with mock.patch.object(mixing, "_EQUAL_ROWS_PER_BLOCK", 16):
        mixed = mix_documents(docs, make_weights(large_spark, a=1.0), settings)
    rows = collect_tuples(mixed.select("doc_id", "copy", spark_partition_id()))

    assert Counter(row[:2] for row in rows) == {
        (doc_id, copy): 600 if doc_id is None else 1
        for doc_id in (None, *range(1200))
        for copy in (1, 2)
    }
    assert (
        max(
            Counter(
                partition_id for doc_id, _, partition_id in rows if doc_id is None
            ).values()
        )
        < 400
    )
