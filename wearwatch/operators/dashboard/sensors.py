"""Datasets for the sensor analytics dashboard page."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wearwatch.functions.frames import aggregate_per_column
from wearwatch.functions.quantiles import quantile, rank_distinct_values
from wearwatch.operators.cleaning import clip_to_fences
from wearwatch.operators.features import add_normalised, compute_finite_ranges
from wearwatch.schema import INFORMATIVE_SENSORS, KEYS


def scatter_points(
    fact: DataFrame, sensors: Sequence[str] = INFORMATIVE_SENSORS
) -> DataFrame:
    """Unpivot readings into sensor value vs. RUL points, coloured by stage. Points missing either value are dropped."""
    points = fact.filter("rul_capped IS NOT NULL").unpivot(
        [*KEYS, "rul_capped", "health_stage"], list(sensors), "sensor", "sensor_value"
    )
    return points.filter("sensor_value IS NOT NULL").select(
        *KEYS, "sensor", "sensor_value", "rul_capped", "health_stage"
    )


def heatmap(fact: DataFrame, sensors: Sequence[str] = INFORMATIVE_SENSORS) -> DataFrame:
    """Return the mean normalised value of each sensor per engine. Higher values indicate more wear.

    Min-max scaling is linear, so it is applied to the means rather than to every reading.
    """
    ranges = compute_finite_ranges(fact, sensors)
    means = fact.groupBy("engine_id").agg(
        *(expr(f"avg({sensor}) AS {sensor}") for sensor in sensors)
    )
    # Clip because floating-point error can push the mean of identical values slightly out of range.
    return add_normalised(clip_to_fences(means, ranges), ranges).drop(*sensors)


def boxplots(
    fact: DataFrame, sensors: Sequence[str] = INFORMATIVE_SENSORS
) -> DataFrame:
    """Return each sensor's exact five-number summary per health stage."""
    ranked_values = rank_distinct_values(fact, sensors, by=["health_stage"]).filter(
        "value IS NOT NULL"
    )
    return ranked_values.groupBy("sensor", "health_stage").agg(
        F.max("value_count").alias("value_count"),
        F.min("value").alias("min_val"),
        quantile(0.25).alias("q1"),
        quantile(0.5).alias("median_val"),
        quantile(0.75).alias("q3"),
        F.max("value").alias("max_val"),
    )


def trend_lines(
    trends: DataFrame, sensors: Sequence[str] = INFORMATIVE_SENSORS
) -> DataFrame:
    """Return each sensor's mean across engines for every stored ``cycle_pct``."""
    statistics = {"value_count": "count({0})", "avg_value": "avg({0})"}
    lines = aggregate_per_column(
        trends.filter("cycle_pct IS NOT NULL"),
        sensors,
        "sensor",
        statistics,
        by=["cycle_pct"],
    )
    return lines.filter("value_count > 0").select("sensor", "cycle_pct", *statistics)
