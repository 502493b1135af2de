"""Verify candidate near duplicates by exact Jaccard similarity, without enumerating every pair in a cluster.

Each task compares the full shingle sets in a *block* of bounded size and emits one edge per member, to the root of
its connected component in that block. Most clusters fit in one block. Larger ones are split into several, with the
most central member, the *pivot*, replicated to each. Members connected to the pivot form the *core* and need not be
compared with each other. Any remaining edge falls into one of two cases:

- The pair shares a *rare* shingle, one with a low document frequency. Counting these gives an upper bound on the
  intersection size, and each pair whose bound meets the threshold is verified as its own block.
- The pair shares only common shingles, so both documents must consist mostly of them. Such members outside the
  core are *doubtful*, and only they are compared blockwise with each other and with the core.

The cost is therefore linear for near duplicates of one text, or for texts and their duplicates that only share a
passage, and no edge is missed. For doubtful members, the cost is their count times the size of their cluster.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from wearwatch.llm.arrays import (
    sizes_to_offsets,
    iter_sorted_groups,
    to_list_array,
    segment_sums,
)
from wearwatch.llm.minhash import MinHashSettings, compute_shingle_sets
from wearwatch.llm.rows import join_lookup
from wearwatch.runtime.scratch import materialize
from wearwatch.runtime.shipping import register_pickle_by_value
from wearwatch.runtime.sizing import IntSetting, get_shuffle_partitions

register_pickle_by_value(__name__)

# The average block size is the number of members per task, clamped to these limits. They never affect results.
BLOCK_DOCUMENTS = IntSetting("spark.wearwatch.llm.blockDocuments", 256)
_MIN_DOCUMENTS = 64
# When sizing blocks, a long text counts as one document per this many shingles.
_SHINGLES_PER_DOCUMENT = 2048
_MAX_RARE_DOC_FREQUENCY = 16
_SHINGLES_PER_PRODUCT = 4096
_ROWS_PER_BATCH = 2048
_COMPARISON_SCHEMA = "key string, doc_id long, first_id long, in_core boolean, rare array<long>, common array<long>"


class _BlockComparison(NamedTuple):
    """Each member's component root and rare shingles within a block, plus the block's common shingles."""

    firsts: np.ndarray
    rare: pa.Array
    common: np.ndarray


def verify_candidates(candidates: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return id pairs that form the same connected components as all similar pairs within each cluster.

    ``candidates`` has a unique ``key``, ``doc_id``, ``text``, ``n_shingles``, ``cluster`` and ``centrality``.
    """
    spark = candidates.sparkSession
    candidates = materialize(candidates)
    capacity = min(
        BLOCK_DOCUMENTS.of(spark),
        max(candidates.count() // get_shuffle_partitions(spark), _MIN_DOCUMENTS),
    )
    cluster_stats = candidates.groupBy("cluster").agg(
        _count_blocks(lit(True), capacity).alias("blocks"),
        F.max(struct("centrality", "key"))["key"].alias("pivot"),
        F.min("n_shingles").alias("smallest"),
    )
    members = join_lookup(candidates, materialize(cluster_stats), "cluster")
    members = members.withColumn("is_pivot", expr("blocks > 1 AND key = pivot"))
    block_ids = expr(
        "if(is_pivot, sequence(0, blocks - 1), array(pmod(xxhash64(key), blocks)))"
    )
    comparisons = materialize(
        _compare_blocks(members.withColumn("block", explode(block_ids)), settings)
    )
    edges = comparisons.select("doc_id", "first_id")
    if comparisons.filter("NOT in_core").isEmpty():
        return edges

    multi_block = comparisons.filter("in_core IS NOT NULL")
    postings = _rare_shingle_postings(multi_block)
    rare_counts = (
        postings.withColumn("key", explode("keys"))
        .groupBy("key")
        .agg(F.sum("shingles").alias("rare"))
    )
    key_stats = (
        multi_block.select("key", "in_core")
        .distinct()
        .join(rare_counts, "key", "left")
        .fillna(0)
    )
    member_stats = materialize(
        members.select("cluster", "key", "n_shingles", "smallest").join(
            key_stats, "key"
        )
    )
    extra_blocks = _build_pair_blocks(postings, member_stats, settings).union(
        _tiles(member_stats, capacity, settings)
    )
    extra_members = candidates.join(extra_blocks, "key").withColumn(
        "is_pivot", lit(False)
    )
    return edges.union(
        _compare_blocks(extra_members, settings).select("doc_id", "first_id")
    )


def _count_blocks(condition: Column, capacity: int) -> Column:
    """Return an aggregate expression for the number of blocks needed by the members matching ``condition``."""
    weight = when(
        condition, ceil(col("n_shingles") / _SHINGLES_PER_DOCUMENT)
    ).otherwise(0)
    return ceil(F.sum(weight) / capacity)


def _rare_shingle_postings(comparisons: DataFrame) -> DataFrame:
    """Return each distinct posting list (``keys``) and the number of rare ``shingles`` that have it."""
    occurrences = comparisons.select("key", explode("rare").alias("shingle"))
    counts = occurrences.selectExpr("shingle", "1 AS holders").union(
        comparisons.select(explode("common"), lit(_MAX_RARE_DOC_FREQUENCY + 1))
    )
    common = (
        counts.groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
        .filter(f"holders > {_MAX_RARE_DOC_FREQUENCY}")
    )
    rare = join_lookup(
        occurrences, materialize(common.select("shingle")), "shingle", "left_anti"
    )
    postings = rare.groupBy("shingle").agg(sort_array(collect_set("key")).alias("keys"))
    return materialize(postings.groupBy("keys").agg(count("*").alias("shingles")))


def _build_pair_blocks(
    postings: DataFrame, members: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return ``key`` and ``block`` for pairs that share rare shingles and could meet the similarity threshold."""
    exploded = postings.select("*", posexplode("keys").alias("place", "key"))
    pairs = exploded.select(
        "key",
        explode(expr("slice(keys, place + 2, size(keys))")).alias("other"),
        "shingles",
    )
    shared_counts = pairs.groupBy("key", "other").agg(F.sum("shingles").alias("shared"))
    member_stats = members.select(
        "key", struct("in_core", "n_shingles", expr("n_shingles - rare AS common"))
    )
    pair_stats = shared_counts.join(member_stats.toDF("key", "a"), "key").join(
        member_stats.toDF("other", "b"), "other"
    )
    max_shared = "(shared + least(a.common, b.common))"
    viable = pair_stats.filter(
        f"100 * {max_shared} >= {settings.percent} * (a.n_shingles + b.n_shingles - {max_shared})"
    )
    unresolved = viable.filter("NOT (a.in_core AND b.in_core)")
    return unresolved.selectExpr(
        "explode(array(key, other))", "xxhash64(key, other)"
    ).toDF("key", "block")


def _tiles(members: DataFrame, capacity: int, settings: MinHashSettings) -> DataFrame:
    """Return ``key`` and ``block`` for the tiles that compare doubtful members with each other and with the core.

    If a pair shares no rare shingle, its intersection is at most the member's common shingle count. Its union is at
    least the member's set size, and at least its rare shingle count plus the cluster's smallest set size.
    """
    may_match = f"100 * (n_shingles - rare) >= {settings.percent} * greatest(n_shingles, rare + smallest)"
    eligible = members.filter(may_match)
    in_core = col("in_core")
    block_counts = eligible.groupBy("cluster").agg(
        _count_blocks(~in_core, capacity).alias("doubtful"),
        _count_blocks(in_core, capacity).alias("core"),
    )
    assignments = join_lookup(
        eligible, materialize(block_counts.filter("doubtful > 0")), "cluster"
    ).selectExpr(
        "*",
        "if(in_core, doubtful + pmod(xxhash64(key), core), pmod(xxhash64(key), doubtful)) AS own",
        "explode(sequence(0, doubtful + if(in_core, 0, core) - 1)) AS other",
    )
    return assignments.selectExpr(
        "key", "least(own, other) * (doubtful + core) + greatest(own, other) AS block"
    )


def _compare_blocks(members: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Label each member of each block with ``first_id``, the root of its connected component in that block.

    For blocks with a pivot, also set ``in_core`` and list each member's shingles that are ``rare`` in the block.
    The pivot's row carries the block's ``common`` shingles.
    """

    def build_block_result(block: pa.Table) -> pa.Table:
        comparison = _compare_block(block, settings)
        is_pivot = block["is_pivot"].to_numpy()
        null_lists = pa.nulls(len(block), pa.list_(pa.int64()))
        columns = {
            "in_core": pa.nulls(len(block), pa.bool_()),
            "rare": null_lists,
            "common": null_lists,
        }
        if is_pivot.any():
            columns["in_core"], columns["rare"] = (
                comparison.firsts == comparison.firsts[is_pivot][0],
                comparison.rare,
            )
            columns["common"] = to_list_array(
                comparison.common, sizes_to_offsets(is_pivot * len(comparison.common))
            )
        root_ids = block["doc_id"].take(comparison.firsts)
        return pa.table(
            {
                "key": block["key"],
                "doc_id": block["doc_id"],
                "first_id": root_ids,
                **columns,
            }
        )

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for block in iter_sorted_groups(batches, ["cluster", "block"]):
            buffer.append(build_block_result(block))
            buffered_rows += len(block)
            if buffered_rows >= _ROWS_PER_BATCH:
                yield from pa.concat_tables(buffer).combine_chunks().to_batches()
                buffer, buffered_rows = [], 0
        if buffer:
            yield from pa.concat_tables(buffer).combine_chunks().to_batches()

    blocks = members.select("cluster", "block", "key", "doc_id", "text", "is_pivot")
    blocks = blocks.repartition(
        get_shuffle_partitions(members.sparkSession), "cluster", "block"
    )
    return blocks.sortWithinPartitions("cluster", "block", "doc_id").mapInArrow(
        compare_partition, _COMPARISON_SCHEMA
    )


def _compare_block(block: pa.Table, settings: MinHashSettings) -> _BlockComparison:
    """Compare all pairs in a block by multiplying its incidence matrix of shared shingles by its transpose."""
    shingles, offsets = compute_shingle_sets(block["text"], settings.shingle_words)
    # Salt the shingles with the cluster id so that each cluster is counted separately.
    shingles = shingles.view(np.int64) ^ block["cluster"][0].as_py()
    sizes = np.diff(offsets)
    order = np.argsort(shingles)
    sorted_shingles = shingles[order]
    member_idx = np.repeat(np.arange(len(sizes)), sizes)[order]
    starts = np.flatnonzero(
        np.concatenate([[True], sorted_shingles[1:] != sorted_shingles[:-1]])
    )
    counts = np.diff(starts, append=len(sorted_shingles))

    postings = member_idx[np.repeat(counts > 1, counts)]
    posting_sizes = counts[counts > 1]
    posting_offsets = sizes_to_offsets(posting_sizes)
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, len(posting_sizes), _SHINGLES_PER_PRODUCT):
        end = min(start + _SHINGLES_PER_PRODUCT, len(posting_sizes))
        incidence = np.zeros((len(sizes), end - start), np.float32)
        columns = np.repeat(np.arange(end - start), posting_sizes[start:end])
        incidence[postings[posting_offsets[start] : posting_offsets[end]], columns] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    adjacency = 100 * intersections >= settings.percent * (
        sizes[:, None] + sizes - intersections
    )

    is_rare = np.empty(len(shingles), bool)
    is_rare[order] = np.repeat(counts <= _MAX_RARE_DOC_FREQUENCY, counts)
    rare = to_list_array(
        shingles[is_rare], sizes_to_offsets(segment_sums(is_rare, offsets, np.int64))
    )
    return _BlockComparison(
        _component_roots(adjacency),
        rare,
        sorted_shingles[starts[counts > _MAX_RARE_DOC_FREQUENCY]],
    )


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index reachable from each node of a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if np.array_equal(min_roots, roots):
            return roots
        roots = min_roots[min_roots]
