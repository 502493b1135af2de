"""Detect near-duplicate documents using b-bit MinHash LSH with exact verification.

1. Any number of documents with identical shingle sets are collapsed into one representative.
2. Representatives that share a band are candidates. In small buckets, pairs are filtered by the similarity estimated
   from their packed signatures. Large buckets are never expanded into pairs: all their members remain candidates.
3. Connected candidates form a cluster, within which ``confirmation`` verifies matches on the full shingle sets.
4. The connected components of the verified matches are the duplicate groups.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    posexplode,
    struct,
    xxhash64,
)

from wearwatch.llm.components import connected_components
from wearwatch.llm.confirmation import verify_candidates
from wearwatch.llm.minhash import MinHashSettings, estimate_jaccard, compute_signatures
from wearwatch.llm.rows import (
    document_key,
    join_lookup,
    deduplicate_by_key,
    pack_rows,
    exclude_keys,
)
from wearwatch.runtime.scratch import materialize

_PAIRED_BUCKET_SIZE = 16


def find_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in the group) and ``kept`` for each row.

    Text is split on whitespace and ASCII letters are lowercased. The threshold is inclusive. A null or empty text
    has no shingles and matches nothing. Rows that share an ID are treated as one document, which can match on any
    of its texts. A row with a null ID belongs to no group: its component is null and it is kept. Other columns are
    ignored, and empty input produces an empty result.
    """
    texts = documents.select(
        document_key("text").alias("key"), col("doc_id").cast("long"), "text"
    )
    hashed = materialize(compute_signatures(texts, settings))
    eligible = hashed.filter("n_shingles > 0 AND doc_id IS NOT NULL")

    first_doc = F.min(struct("doc_id", "key", "n_shingles", "signature")).alias("first")
    shingle_sets = eligible.groupBy("set_digest").agg(
        first_doc, count("*").alias("copies")
    )
    set_id = monotonically_increasing_id().alias("set_id")
    representatives = materialize(
        shingle_sets.select(set_id, "set_digest", "copies", "first.*")
    )
    min_ids = representatives.filter("copies > 1").select(
        "set_digest", col("doc_id").alias("first_id")
    )
    dup_edges = join_lookup(
        eligible.select("set_digest", "doc_id"), min_ids, "set_digest"
    ).select("doc_id", "first_id")

    cluster_members = _clustered(representatives, settings)
    candidates = deduplicate_by_key(
        pack_rows(texts.select("key", "text"), col("key")), eligible
    )
    candidates = join_lookup(candidates.select("row.*"), cluster_members, "key")
    roots = connected_components(
        dup_edges.union(verify_candidates(candidates, settings))
    )

    grouped = join_lookup(
        hashed.select("doc_id", "n_shingles"),
        roots.toDF("doc_id", "root"),
        "doc_id",
        "left",
    )
    return grouped.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep one row with the smallest ID from each ``find_near_duplicates`` group, preserving all columns."""
    groups = (
        find_near_duplicates(documents, settings)
        .filter("doc_id IS NOT NULL")
        .withColumnRenamed("doc_id", "key")
    )
    canonical_docs = exclude_keys(
        pack_rows(documents, col("doc_id").cast("long")), groups.filter("NOT kept")
    )
    return deduplicate_by_key(canonical_docs, groups.filter("kept")).select("row.*")


def _clustered(representatives: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return the representatives that have a candidate match, with their ``cluster`` and ``centrality`` within it.

    The join key is the unique ``set_id``, which avoids join fan-out when one ``doc_id`` has many texts.
    """
    bands = representatives.select(
        "set_id", posexplode("signature").alias("band", "minima")
    )
    bucketed = bands.select("set_id", xxhash64("band", "minima").alias("bucket"))
    buckets = bucketed.groupBy("bucket").agg(
        count("*").alias("size"), F.min("set_id").alias("other_id")
    )
    collisions = materialize(
        join_lookup(
            bucketed,
            materialize(buckets.filter("size > 1")),
            "bucket",
            counted_in="size",
        )
    )

    small_buckets = collisions.filter(col("size") <= _PAIRED_BUCKET_SIZE).select(
        "bucket", "set_id"
    )
    pairs = (
        small_buckets.join(small_buckets.toDF("bucket", "other_id"), "bucket")
        .filter("other_id < set_id")
        .drop("bucket")
        .distinct()
    )
    signatures = representatives.select("set_id", "signature")
    similarity = estimate_jaccard(col("signature"), col("other_signature"), settings)
    similar_pairs = pairs.join(signatures, "set_id").join(
        signatures.toDF("other_id", "other_signature"), "other_id"
    )
    similar_pairs = similar_pairs.filter(similarity >= settings.least_estimate).select(
        "set_id", "other_id"
    )
    large_bucket_edges = collisions.filter(col("size") > _PAIRED_BUCKET_SIZE).select(
        "set_id", "other_id"
    )
    roots = connected_components(similar_pairs.union(large_bucket_edges))

    clusters = roots.union(roots.select("root", "root").distinct()).toDF(
        "set_id", "cluster"
    )
    centrality = collisions.groupBy("set_id").agg(F.sum("size").alias("centrality"))
    set_sizes = representatives.select("set_id", "doc_id", "key", "n_shingles")
    return materialize(
        clusters.join(centrality, "set_id").join(set_sizes, "set_id").drop("set_id")
    )
