"""Exact quantiles computed without collecting a column into a single task.

Spark's ``percentile`` keeps every distinct value of a group in one buffer. This module counts equal values
first, which greatly reduces quantised sensor data before the shuffle, then uses a distributed running
count to find the rank range of each distinct value.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, lit

from wearwatch.functions import sql_text
from wearwatch.functions.series import Series
from wearwatch.runtime.sizing import materialize_if_large


def rank_distinct_values(
    df: DataFrame, sensors: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group, ``sensor`` and distinct ``value``, including null. NaN is treated as null.

    The value occurs in ``copies`` rows, whose zero-based ranks end just before ``ranks_upto``. The columns
    ``value_count``, ``missing_count`` and ``value_sum`` are totals per group and sensor. Group the result
    by those keys and aggregate it with ``quantile``.
    """
    values_sql = ", ".join(map(sql_text.nan_to_null, sensors))
    value_counts = (
        df.selectExpr(*by, f"posexplode(array({values_sql})) AS (sensor, value)")
        .groupBy(*by, "sensor", "value")
        .count()
        .withColumn("sensor", get(lit(list(sensors)), col("sensor")))
        .withColumn("copies", expr("if(value IS NULL, 0, count)"))
    )
    series = Series.of(materialize_if_large(value_counts), [*by, "sensor"], ["value"])
    totals = {
        "value_count": col("copies"),
        "missing_count": expr("count - copies"),
        "value_sum": expr("coalesce(value * copies, 0)"),
    }
    return series.sums(running={"ranks_upto": col("copies")}, whole=totals).rows.drop(
        "count"
    )


def quantile(probability: float) -> Column:
    """Aggregate ranked values to an exact quantile, ignoring nulls, as defined by ``interpolate_quantile``."""
    position = f"(value_count - 1) * {probability}D"
    lower, upper = (
        f"max(if({round_func}({position}) BETWEEN ranks_upto - copies AND ranks_upto - 1, value, NULL))"
        for round_func in ("floor", "ceil")
    )
    weight = f"max({position} - floor({position}))"
    return expr(
        f"if({lower} = {upper}, {lower}, (1 - {weight}) * {lower} + {weight} * {upper})"
    )


def bracketing_values_sql(positions: Sequence[str]) -> str:
    """Return SQL that collects the ranked values bracketing ``positions``, with their ``first`` and ``last`` ranks."""
    brackets_position = f"exists(array({', '.join(positions)}), at -> at > ranks_upto - copies - 1 AND at < ranks_upto)"
    rank_range = "named_struct('value', value, 'first', ranks_upto - copies, 'last', ranks_upto - 1)"
    return f"collect_list(if({brackets_position}, {rank_range}, NULL))"


def interpolate_quantile(
    probability: float, size: int, value_at: Callable[[int], float]
) -> float:
    """Return the quantile of ``size`` sorted values, linearly interpolated at position ``(size - 1) * probability``."""
    position = (size - 1) * probability
    lower = value_at(math.floor(position))
    upper = value_at(math.ceil(position))
    weight = position % 1
    return lower if lower == upper else (1 - weight) * lower + weight * upper
