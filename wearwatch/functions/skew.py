"""Skew handling for joins and grouped operations when one key, such as an endurance rig, dominates a table."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    when,
)

from wearwatch.runtime.sizing import (
    MIN_HOT_ROWS,
    fits_broadcast,
    is_small,
    materialize_if_large,
    get_shuffle_partitions,
)

# Splits are hash-partitioned, so each shuffle partition needs several to balance the load.
_SPLITS_PER_PARTITION = 8
# A key smaller than an average task is only worth splitting if it adds this many rows to its task.
_STRAGGLER_ROWS = 500_000


@dataclass(frozen=True)
class HotKeys:
    """The values of ``keys`` that would cause straggler tasks, and the target number of rows per split.

    The split size scales with the table, so the number of hot keys and splits is bounded by the number of shuffle
    partitions and does not grow with the data.
    """

    keys: Sequence[str]
    values: Sequence[tuple] = ()
    piece_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.values)

    @cached_property
    def match(self) -> Column:
        """A predicate matching rows with a hot key. Pushed down, it lets a scan skip files that contain none."""
        if len(self.keys) == 1 and (None,) not in self.values:
            return col(self.keys[0]).isin([value for (value,) in self.values])

        def matches_key(values: tuple) -> Column:
            conditions = (
                col(key).eqNullSafe(value)
                for key, value in zip(self.keys, values, strict=True)
            )
            return reduce(operator.and_, conditions, lit(True))

        return reduce(operator.or_, map(matches_key, self.values), lit(False))


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], counts_df: DataFrame | None = None
) -> HotKeys:
    """Find hot keys by counting rows per key, reading only the key columns. Without keys the table is one group.

    Pass a precomputed ``counts_df`` (the key columns followed by the row count) to avoid that shuffle.
    """
    if is_small(rows):
        return HotKeys(keys)
    min_rows = MIN_HOT_ROWS.of(rows.sparkSession)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    counts_df = (rows.groupBy(*keys).count() if counts_df is None else counts_df).toDF(
        *keys, "_rows"
    )
    top_keys = (
        counts_df.filter(f"_rows > {min_rows}")
        .orderBy(desc("_rows"))
        .take(num_partitions * _SPLITS_PER_PARTITION)
    )
    rows_per_task = rows.count() // num_partitions if top_keys else 0
    rows_per_split = max(min_rows, rows_per_task // _SPLITS_PER_PARTITION)
    skew_threshold = max(rows_per_split, min(rows_per_task, _STRAGGLER_ROWS))
    return HotKeys(
        keys,
        [tuple(key) for *key, count in top_keys if count > skew_threshold],
        rows_per_split,
    )


class EngineLookup:
    """A lookup table with one row per ``engine_id``, computed and sized once for reuse across joins.

    The table is broadcast if it is small enough. Otherwise the readings of hot engines are salted across all
    shuffle partitions, and their lookup rows are replicated per salt. The first join determines the hot engines.
    """

    def __init__(self, engines: DataFrame):
        self._engines = materialize_if_large(engines)
        self._are_few = fits_broadcast(self._engines)
        self._hot: HotKeys | None = None

    def join(self, readings_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join readings to the lookup table. Supports inner, left, left semi and left anti joins."""
        if self._are_few:
            return readings_df.join(broadcast(self._engines), "engine_id", how)
        if self._hot is None:
            self._hot = find_hot_keys(readings_df, ["engine_id"])
        num_salts = when(
            self._hot.match, get_shuffle_partitions(readings_df.sparkSession)
        ).otherwise(1)
        hash_cols = [
            name for name in ("cycle", "row_id") if name in readings_df.columns
        ] or readings_df.columns
        salted_df = readings_df.withColumn("_salt", pmod(F.hash(*hash_cols), num_salts))
        replicated_df = self._engines.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df, ["engine_id", "_salt"], how).drop("_salt")


def join_engines(
    readings_df: DataFrame, engines: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join readings to a table with one row per ``engine_id``, using ``EngineLookup``."""
    return EngineLookup(engines).join(readings_df, how)


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int = 1,
    rank_as: str | None = None,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based rank column if ``rank_as`` is set.

    Spark pushes a window group limit of up to 1,000 into every map task, before the shuffle. However large a
    group is, each map task shuffles at most ``count`` of its rows.
    """
    rank_col = rank_as or "_rank"
    ranked_df = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    top_df = ranked_df.filter(f"{rank_col} <= {count}")
    return top_df if rank_as else top_df.drop(rank_col)
