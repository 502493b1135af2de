"""Sketch-based approximations and sampling for queries that are too expensive to compute exactly."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from wearwatch.functions import sql_text
from wearwatch.functions.bands import STAGES, case_when
from wearwatch.functions.frames import create_local_df, aggregate_per_column
from wearwatch.functions.skew import top_per_group
from wearwatch.runtime.sizing import get_shuffle_partitions
from wearwatch.schema import INFORMATIVE_SENSORS, KEYS, SENSORS
from wearwatch.settings import DEFAULTS

# An HLL sketch with 2^13 registers counts distinct engines with a standard error of 1.1%.
_SKETCH_BITS = 13

# A KLL sketch of size k has a rank error of about 1/k. Multiplying 1/error by this factor gives a wide safety margin.
_SKETCH_MARGIN = 10

_QUANTILES = {"min_val": 0.0, "q1": 0.25, "median_val": 0.5, "q3": 0.75, "max_val": 1.0}


def _add_merge_bucket(df: DataFrame) -> DataFrame:
    """Assign input partitions to buckets for a two-stage merge, so no single task has to merge every sketch."""
    return df.withColumn(
        "_lane", spark_partition_id() % get_shuffle_partitions(df.sparkSession)
    )


def _estimate_five_number_summary(
    df: DataFrame, sensors: Sequence[str], rank_error: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return the exact count, min and max, and approximate quartiles, for each group and sensor with values."""
    sketch_size = round(_SKETCH_MARGIN / rank_error)
    sketch_agg = {"sketch": f"kll_sketch_agg_double({{0}}, {sketch_size})"}
    partials = aggregate_per_column(
        _add_merge_bucket(df.select(*by, *sensors)),
        sensors,
        "sensor",
        sketch_agg,
        [*by, "_lane"],
    )
    merged = partials.groupBy("sensor", *by).agg(
        expr(f"kll_merge_agg_double(sketch, {sketch_size}) AS sketch")
    )
    non_empty = merged.withColumn(
        "value_count", kll_sketch_get_n_double("sketch")
    ).filter("value_count > 0")
    quantile_cols = {
        name: kll_sketch_get_quantile_double("sketch", lit(q))
        for name, q in _QUANTILES.items()
    }
    return non_empty.withColumns(quantile_cols).drop("sketch")


def estimate_sensor_fences(
    readings: DataFrame,
    sensors: Sequence[str] = SENSORS,
    rank_error: float = 0.001,
    factor: float = DEFAULTS.fence_factor,
) -> DataFrame:
    """Estimate the quartiles of each sensor's finite values and derive the IQR fences used for clipping.

    Each estimate's rank error is less than ``rank_error`` times the number of values.
    """
    finite = readings.selectExpr(
        *(f"{sql_text.finite_or_null(sensor)} AS {sensor}" for sensor in sensors)
    )
    all_sensors = create_local_df(readings.sparkSession, zip(sensors), "sensor string")
    margin = f"{sql_text.double(factor)} * (q3 - q1)"
    return all_sensors.join(
        broadcast(_estimate_five_number_summary(finite, sensors, rank_error)),
        "sensor",
        "left",
    ).selectExpr(
        "sensor",
        "coalesce(value_count, 0) AS value_count",
        *("q1", "median_val", "q3"),
        f"q1 - {margin} AS lower_fence",
        f"q3 + {margin} AS upper_fence",
    )


def estimate_sensor_boxplots(
    fact: DataFrame,
    sensors: Sequence[str] = INFORMATIVE_SENSORS,
    rank_error: float = 0.01,
) -> DataFrame:
    """Estimate each sensor's quartiles per stage and regime. The count, min and max are exact."""
    return _estimate_five_number_summary(
        fact, sensors, rank_error, by=["health_stage", "op_regime"]
    )


def engine_sketches(fact: DataFrame) -> DataFrame:
    """Return the reading count and a mergeable HLL sketch of engine IDs per stage and regime."""
    group_keys = ["health_stage", "op_regime"]
    buckets = _add_merge_bucket(fact.select(*group_keys, "engine_id")).groupBy(
        *group_keys, "_lane"
    )
    buckets = buckets.agg(
        F.count("*").alias("rows"),
        hll_sketch_agg("engine_id", _SKETCH_BITS).alias("sketch"),
    )
    return buckets.groupBy(*group_keys).agg(
        F.sum("rows").alias("readings"), hll_union_agg("sketch").alias("engines")
    )


def estimate_distinct_engines(sketches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate the distinct engine count from any subset of sketches, without rescanning the readings."""
    return sketches.groupBy(*by).agg(
        expr("coalesce(sum(readings), 0) AS readings"),
        hll_sketch_estimate(hll_union_agg("engines")).alias("engine_estimate"),
    )


def estimate_engine_count_cube(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct engine count per stage and regime, per stage, per regime and for the fleet."""
    grouping_sets = {
        "stage_regime": ["health_stage", "op_regime"],
        "stage": ["health_stage"],
        "regime": ["op_regime"],
        "fleet": [],
    }
    estimates = [
        estimate_distinct_engines(sketches, by).selectExpr(
            f"'{level}' AS group_level", "*"
        )
        for level, by in grouping_sets.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), estimates)


def sample_per_stage(fact: DataFrame, size: int = 500, seed: int = 0) -> DataFrame:
    """Uniformly sample ``size`` labelled readings from each stage, keeping all of them if the stage has fewer.

    The readings with the smallest ID hashes are selected, so the sample does not depend on row order. ``weight`` is
    the number of readings that each sampled row represents.
    """
    stage = col("health_stage")
    id_hash = shiftrightunsigned(xxhash64("reading_id", lit(seed)), 1)
    eligible = fact.filter(stage.isin(*STAGES) & isnotnull("rul_capped")).withColumn(
        "_ticket", id_hash
    )
    eligible = eligible.withColumn("_magnitude", expr("floor(log2(_ticket + 1D))"))

    # A log2 histogram of the hashes gives a cutoff per stage, which limits the sort to roughly the sample size.
    totals = dict.fromkeys(STAGES, 0)
    cutoffs = dict.fromkeys(STAGES, 0)
    for name, magnitude, count in sorted(
        eligible.groupBy(stage, "_magnitude").count().collect()
    ):
        if totals[name] < size:
            cutoffs[name] = magnitude
        totals[name] += count
    weights = {name: max(total / size, 1.0) for name, total in totals.items()}

    def lookup_by_stage(values: dict) -> Column:
        return case_when(
            [(stage == name, value) for name, value in values.items()], None
        )

    candidates = eligible.filter(col("_magnitude") <= lookup_by_stage(cutoffs))
    sampled = top_per_group(
        candidates, ["health_stage"], ["_ticket", "reading_id"], size
    )
    return sampled.select(
        "reading_id",
        *KEYS,
        "health_stage",
        "rul_capped",
        *INFORMATIVE_SENSORS,
        lookup_by_stage(weights).alias("weight"),
    )
