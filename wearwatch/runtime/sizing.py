"""Size checks for choosing between a standard plan and one that mitigates key skew.

The thresholds are session settings. They affect only the execution plan, never the results.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import shiftright, spark_partition_id

from wearwatch.runtime.scratch import materialize


@dataclass(frozen=True)
class IntSetting:
    """An integer session setting with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Inputs up to this size fit in a single task, so hot key detection is skipped.
SMALL_INPUT_BYTES = IntSetting("spark.wearwatch.smallInputBytes", 512 << 10)
# Keys with at most this many rows are never treated as hot keys.
MIN_HOT_ROWS = IntSetting("spark.wearwatch.minHotRows", 32_768)
# Maximum number of rows (engines or keys of changed readings) to broadcast.
BROADCAST_ROWS = IntSetting("spark.wearwatch.broadcastRows", 500_000)

# Spark's default minimum and maximum split sizes for a scan task.
_MIN_SPLIT_BYTES = 4 << 20
_MAX_SPLIT_BYTES = 128 << 20
_MIN_REPARTITION_BYTES = 1 << 20
_REPARTITION_BLOCK_BITS = 9


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total input size of ``rows`` without running a job. Unknown sizes are treated as very large."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )


def estimate_scan_tasks(rows: DataFrame) -> int:
    """Estimate a task count that uses every core and targets at most one input split per task."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        num_cores,
        min(
            estimate_input_bytes(rows) // _MAX_SPLIT_BYTES,
            get_shuffle_partitions(rows.sparkSession),
        ),
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the input of ``rows`` is small enough for a single task."""
    return estimate_input_bytes(rows) <= SMALL_INPUT_BYTES.of(rows.sparkSession)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a narrow DataFrame is small enough to broadcast. Triggers a count unless its input is small."""
    return is_small(rows) or rows.count() <= BROADCAST_ROWS.of(rows.sparkSession)


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse, unless its input is small enough that recomputing it is cheaper."""
    return rows if is_small(rows) else materialize(rows)


def repartition_if_needed(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition a scan across all cores only if its row group layout would leave most of them idle.

    The shuffle is worthwhile before expensive per-row work, such as parsing or writing. Rows are partitioned
    in blocks of consecutive IDs to preserve the locality of each engine's readings.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(df)
    if not _MIN_REPARTITION_BYTES < input_bytes < num_cores * _MAX_SPLIT_BYTES:
        return df
    may_use_half_of_cores = 2 * input_bytes >= num_cores * _MIN_SPLIT_BYTES
    if (
        may_use_half_of_cores
        and 2 * df.select(spark_partition_id()).distinct().count() >= num_cores
    ):
        return df
    return df.repartition(num_cores, shiftright(id_column, _REPARTITION_BLOCK_BITS))
