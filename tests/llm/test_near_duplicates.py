"""Test that near-duplicate groups match a brute-force Jaccard comparison, regardless of partitioning."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_documents, prose
from tests.support import get_executed_plan, collect_tuples
from wearwatch.functions.frames import create_local_df
from wearwatch.llm import confirmation, near_duplicates, queries
from wearwatch.llm.components import connected_components
from wearwatch.llm.minhash import MinHashSettings, estimate_jaccard, compute_signatures
from wearwatch.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from wearwatch.llm.rows import join_lookup
from wearwatch.runtime import sizing


def numbered(start, stop):
    return " ".join(f"n{number}" for number in range(start, stop))


def mutate_text(text, n_changes, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_changes):
        words[position] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def assert_groups(result, texts, percent):
    roots = brute_force.near_duplicate_components(texts, percent)
    expected = [
        (key, len(brute_force.shingles(texts[key])), root, key == root)
        for key, root in roots.items()
    ]
    assert sorted(collect_tuples(result)) == sorted(expected)


def test_sample_groups_match_brute_force(spark, sample_dir, sample_texts):
    assert_groups(queries.near_duplicate_groups(spark, sample_dir), sample_texts, 85)


def test_splitting_large_cluster_into_blocks_preserves_edges_near_threshold(
    large_spark,
):
    large_spark.conf.set(confirmation.BLOCK_DOCUMENTS.key, 16)
    rng, template = random.Random(0), prose(0, 200)
    variants = [mutate_text(template, 5, rng) for _ in range(12)]
    texts = [template] * 40 + [
        mutate_text(template, rng.randrange(1, 7), rng) for _ in range(150)
    ]
    texts += [mutate_text(variant, 1, rng) for variant in variants for _ in range(3)]
    texts += [mutate_text(variants[0], 1, rng) for _ in range(40)]
    texts += [numbered(start, start + 104) for start in range(0, 200, 8)]
    # A Jaccard similarity of 17/20 is exactly at the threshold, and 16/19 is just below it.
    texts += [
        numbered(1000, 1024),
        numbered(1000, 1021),
        numbered(2000, 2023),
        numbered(2000, 2020),
    ]
    rng.shuffle(texts)

    result = find_near_duplicates(
        make_documents(large_spark, enumerate(texts)), MinHashSettings(percent=85)
    )

    assert_groups(result, dict(enumerate(texts)), 85)


def test_near_duplicates_and_pairs_sharing_a_passage_skip_tiling(spark, monkeypatch):
    session = spark.newSession()
    original = confirmation._tiles
    tile_dfs = []
    session.conf.set(confirmation.BLOCK_DOCUMENTS.key, 16)
    monkeypatch.setattr(
        confirmation,
        "_tiles",
        lambda *args: tile_dfs.append(original(*args)) or tile_dfs[-1],
    )
    rng = random.Random(1)
    template = prose(0, 300)
    passage = prose(1, 150)
    texts = [mutate_text(template, 1, rng) for _ in range(200)]
    texts += [
        f"{passage} {prose(seed, 25)} {suffix}"
        for seed in range(2, 202)
        for suffix in ("this", "that")
    ]

    result = find_near_duplicates(make_documents(session, enumerate(texts)))

    assert_groups(result, dict(enumerate(texts)), 80)
    assert result.filter("kept").count() == 1 + 200 and tile_dfs[0].isEmpty()


def test_edge_case_rows_are_deduplicated_to_one_row_per_group(odd_documents):
    groups_df = find_near_duplicates(odd_documents)
    deduped_df = drop_near_duplicates(odd_documents)

    expected = [
        (
            doc_id,
            len(brute_force.shingles(text)),
            5 if doc_id == 6 else doc_id,
            doc_id != 6,
        )
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert Counter(collect_tuples(groups_df)) == Counter(expected)
    assert Counter(collect_tuples(deduped_df, "doc_id")) == Counter(
        zip([None, None, -10, 1, 2, 3, 4, 5, 7, 8, 9])
    )
    assert deduped_df.dtypes == odd_documents.dtypes


def test_empty_input_returns_no_rows(no_documents):
    assert drop_near_duplicates(no_documents).collect() == []


@pytest.mark.parametrize(("bits", "band_minima"), [(1, 12), (2, 10), (8, 8)])
def test_jaccard_estimate_corrects_for_hash_collisions(spark, bits, band_minima):
    settings = MinHashSettings(bits=bits, band_minima=band_minima)
    signatures = compute_signatures(
        make_documents(
            spark, [(start, numbered(start, start + 604)) for start in (0, 200, 5000)]
        ),
        settings,
    )
    reference = lit(signatures.filter("doc_id = 0").first().signature).cast(
        "array<long>"
    )

    estimates = dict(
        collect_tuples(
            signatures.select(
                "doc_id", estimate_jaccard(reference, col("signature"), settings)
            )
        )
    )

    assert estimates == {
        0: 1,
        200: pytest.approx(0.5, abs=0.08),
        5000: pytest.approx(0, abs=0.08),
    }


def test_connected_components_of_long_paths_and_random_graphs(spark):
    rng = random.Random(2)
    path = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(path, path[1:]),
        *((rng.randrange(300), rng.randrange(300)) for _ in range(200)),
        (-5, -5),
    ]

    result = connected_components(create_local_df(spark, edges, "a long, b long"))

    roots = brute_force.components({node for edge in edges for node in edge}, edges)
    assert sorted(collect_tuples(result)) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_non_broadcast_lookup_join_spreads_hot_key_across_partitions(large_spark):
    large_spark.conf.set("spark.sql.adaptive.enabled", False)
    skewed_df = large_spark.range(0, 3000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )

    joined = join_lookup(skewed_df, large_spark.range(3000).toDF("key"), "key")

    assert joined.count() == 3000 and "Broadcast" not in get_executed_plan(joined)
    assert (
        len(
            {
                partition_id
                for key, partition_id in collect_tuples(
                    joined.select("key", spark_partition_id())
                )
                if key == 0
            }
        )
        > 2
    )


@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (11, False)])
def test_array_elements_count_towards_broadcast_threshold(
    large_spark, length, is_broadcast
):
    large_spark.conf.set(sizing.BROADCAST_ROWS.key, 50)
    lookup = large_spark.range(5).selectExpr(
        "id AS key", f"array_repeat(id, {length}) AS items"
    )

    joined = join_lookup(large_spark.range(20).toDF("key"), lookup, "key")

    assert ("Broadcast" in get_executed_plan(joined)) == is_broadcast


def test_texts_sharing_an_id_form_separate_candidate_clusters(spark, monkeypatch):
    original = near_duplicates._clustered
    member_dfs = []
    monkeypatch.setattr(
        near_duplicates,
        "_clustered",
        lambda *args: member_dfs.append(original(*args)) or member_dfs[-1],
    )
    texts = [
        row
        for seed in range(1, 41)
        for row in [(500, prose(seed, 80)), (seed, f"{prose(seed, 80)} more")]
    ]

    result = find_near_duplicates(
        make_documents(spark, [*texts, (600, prose(600, 80))])
    )

    assert set(collect_tuples(result, "doc_id", "component_id")) == {
        (600, 600),
        *((doc_id, 1) for doc_id, _ in texts),
    }
    assert (
        collect_tuples(member_dfs[0].groupBy("cluster").count(), "count") == [(2,)] * 40
    )
