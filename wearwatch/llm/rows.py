"""DataFrame helpers shared by the corpus operators: row keys, skew-aware lookup joins and let bindings."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    concat_ws,
    explode,
    lit,
    md5,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from wearwatch.functions.skew import find_hot_keys, top_per_group
from wearwatch.runtime.scratch import materialize
from wearwatch.runtime.sizing import (
    fits_broadcast,
    estimate_input_bytes,
    get_shuffle_partitions,
)

_BROADCAST_FILE_BYTES = 128 << 20


def document_key(*content_cols: str) -> Column:
    """Build a row key from ``doc_id`` and hashes of ``content_cols``, since IDs may be null or duplicated."""
    return concat_ws(":", "doc_id", *map(xxhash64, content_cols))


def pack_rows(df: DataFrame, key: Column) -> DataFrame:
    """Return ``key`` and a ``row`` struct of all columns, so that internal columns cannot collide with the caller's."""
    return df.select(key.alias("key"), struct("*").alias("row"))


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    counted_in: str | None = None,
) -> DataFrame:
    """Join to a narrow, materialized lookup table with one row per ``key`` (inner, left, left semi or left anti).

    A small lookup table is broadcast. Otherwise hot keys are salted by input partition ID, which also distributes
    identical rows. Detecting hot keys requires an extra shuffle unless ``counted_in`` names a lookup column that
    holds each key's row count.
    """
    if _can_broadcast(lookup):
        return df.join(broadcast(lookup), key, how)
    hot_keys = find_hot_keys(
        df, [key], lookup.select(key, counted_in) if counted_in else None
    )
    if not hot_keys:
        return df.join(lookup, key, how)
    n_salts = when(hot_keys.match, get_shuffle_partitions(df.sparkSession)).otherwise(1)
    salted = df.withColumn("_salt", pmod(spark_partition_id(), n_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def _can_broadcast(lookup: DataFrame) -> bool:
    """Check broadcast limits on bytes, rows and array elements, which can be far larger in memory than on disk."""
    exploded = [
        lookup.select(explode(name))
        for name, dtype in lookup.dtypes
        if dtype.startswith("array")
    ]
    return estimate_input_bytes(lookup) <= _BROADCAST_FILE_BYTES and all(
        map(fits_broadcast, [lookup, *exploded])
    )


def exclude_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the packed rows whose ``key`` appears in ``keys``."""
    return join_lookup(
        df, materialize(keys.select("key").distinct()), "key", "left_anti"
    )


def deduplicate_by_key(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Deterministically deduplicate the packed rows whose ``key`` appears more than once in ``keys``.

    Only those rows are shuffled.
    """
    dup_keys = materialize(
        keys.groupBy("key").count().filter("count > 1").select("key")
    )
    if dup_keys.isEmpty():
        return df
    deduplicated = top_per_group(
        join_lookup(df, dup_keys, "key", "left_semi"), ["key"], [md5(to_json("row"))]
    )
    return join_lookup(df, dup_keys, "key", "left_anti").unionByName(deduplicated)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` uses it, even inside the lambda of an array function."""
    return transform(array(value), lambda bound: body(bound))[0]
