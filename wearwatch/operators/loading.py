"""Load exports into the fact table: key constraints, deduplication, upserts and surrogate keys.

Parquet does not enforce keys or generate IDs, so both are handled before writing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, desc_nulls_last, expr, lit

from wearwatch.functions.series import Series, add_row_numbers
from wearwatch.functions.skew import join_engines, top_per_group
from wearwatch.runtime.scratch import materialize
from wearwatch.runtime.sizing import fits_broadcast, materialize_if_large
from wearwatch.schema import FACT_READINGS, KEYS

HAS_NULL_KEY = "engine_id IS NULL OR cycle IS NULL"

_STORAGE_BLOCK_EXPR = "cycle DIV 65536"


def cluster_by_engine(readings: DataFrame, num_files: int | None = None) -> DataFrame:
    """Repartition unique readings by engine and sort them for writing, splitting very long series into cycle blocks.

    This lets downstream jobs skip row groups by engine, pre-aggregate an engine's readings before a shuffle, and
    correct an engine by rewriting one file. If ``num_files`` is omitted, Spark chooses it based on data size.
    """
    partition_cols = [col("engine_id"), expr(_STORAGE_BLOCK_EXPR)]
    partitioned = (
        readings.repartition(num_files, *partition_cols)
        if num_files
        else readings.repartition(*partition_cols)
    )
    return partitioned.sortWithinPartitions(*KEYS)


def get_max_id(table: DataFrame, column: str) -> int:
    """Return the highest existing ID, used as the offset for new IDs, or 0 if the table is empty."""
    return table.agg(F.max(column)).first()[0] or 0


def classify_inserts(fact: DataFrame, export: DataFrame) -> DataFrame:
    """Classify the outcome of inserting each export row in ``update_id`` order. Exact duplicates count once.

    ``outcome`` is the first match among ``null_key``, ``already_stored``, ``repeated_key`` and
    ``inserted``. Inserted rows get consecutive ``reading_id`` values after the current maximum.
    """
    first_updates = (
        export.filter(f"NOT ({HAS_NULL_KEY})")
        .groupBy(*KEYS)
        .agg(F.min("update_id").alias("_first_id"))
    )
    flagged_keys = first_updates.join(
        fact.selectExpr(*KEYS, "true AS _stored"), list(KEYS), "left"
    )
    ordered_keys = Series.of(materialize_if_large(flagged_keys), [], ["_first_id"])
    # Materializing this side gives Spark its size and lets it split the join on skewed keys.
    key_status = materialize(
        ordered_keys.sums(running={"_new_keys": expr("int(_stored IS NULL)")}).rows
    )

    outcome_sql = """CASE
        WHEN _first_id IS NULL THEN 'null_key'
        WHEN _stored THEN 'already_stored'
        WHEN update_id > _first_id THEN 'repeated_key'
        ELSE 'inserted'
    END"""
    outcomes = export.join(key_status, list(KEYS), "left").selectExpr(
        *export.columns,
        f"{outcome_sql} AS outcome",
        f"if(outcome = 'inserted', _new_keys + {get_max_id(fact, 'reading_id')}, NULL) AS reading_id",
    )
    return top_per_group(outcomes, ["update_id", "outcome"], ["update_id"])


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per engine and cycle by ``exported_at``, breaking ties by highest ``update_id``.

    Null timestamps are treated as oldest. Updates with a null key are dropped.
    """
    newest_first = [desc_nulls_last("exported_at"), desc("update_id")]
    return top_per_group(updates.filter(f"NOT ({HAS_NULL_KEY})"), KEYS, newest_first)


def merge_changes(fact: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the fact rows to upsert for ``updates``, with ``merge_action`` set to ``updated`` or ``inserted``.

    Existing keys keep their ``reading_id`` and include their ``file_name``. New keys get IDs after the current maximum.
    Readings of engines with no updates are filtered out during the scan.
    """
    latest_updates = materialize_if_large(get_latest_updates(updates))
    engine_ids = latest_updates.select("engine_id").distinct()
    existing = join_engines(
        fact.select("reading_id", *KEYS, "file_name"), engine_ids, "left_semi"
    )
    joined = materialize(latest_updates.join(existing, list(KEYS), "left"))
    updated = joined.filter("reading_id IS NOT NULL").withColumn(
        "merge_action", lit("updated")
    )
    unmatched = joined.filter("reading_id IS NULL").withColumn(
        "merge_action", lit("inserted")
    )
    inserted = add_row_numbers(
        unmatched, KEYS, "reading_id", after=get_max_id(fact, "reading_id")
    )
    return updated.unionByName(inserted).select(
        *FACT_READINGS.names, "merge_action", "file_name"
    )


def upsert_changes(fact: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the fact table with ``changes`` upserted by key.

    A small change set is broadcast, so existing rows are not shuffled. A large one needs a single shuffle, which
    also clusters the table in the same way as ``cluster_by_engine``.
    """
    changes = changes.select(*fact.columns)
    if fits_broadcast(changes):
        return changes.unionByName(
            fact.join(broadcast(changes.select(*KEYS)), list(KEYS), "left_anti")
        )
    versions = changes.withColumn("_age", lit(0)).union(fact.withColumn("_age", lit(1)))
    partitioned = versions.withColumn("_block", expr(_STORAGE_BLOCK_EXPR)).repartition(
        "engine_id", "_block"
    )
    return top_per_group(
        partitioned, ["engine_id", "_block", "cycle"], ["_age"]
    ).select(*fact.columns)
