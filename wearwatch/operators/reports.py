"""The four summary reports built from the store's tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc, expr, row_number

from wearwatch.functions.frames import aggregate_per_column
from wearwatch.functions.rounding import round_half_away

# Default sensors for the sensor statistics report.
KEY_SENSORS = ("sensor_02", "sensor_04", "sensor_07", "sensor_11", "sensor_15")


def stage_distribution(fact: DataFrame) -> DataFrame:
    """Return the row count, percentage of total and mean RUL per health stage, sorted by ascending mean RUL."""
    stage_stats = fact.groupBy("health_stage").agg(
        count("*").alias("row_count"),
        expr(round_half_away("avg(rul_capped)", 1)).alias("avg_rul"),
    )
    total_rows = fact.agg(count("*")).scalar()
    pct_of_total = expr(round_half_away("100D * row_count / total", 1)).alias(
        "pct_of_total"
    )
    report_df = stage_stats.withColumn("total", total_rows).select(
        "health_stage", "row_count", pct_of_total, "avg_rul"
    )
    return report_df.orderBy("avg_rul", "health_stage")


def closest_to_failure(
    fact: DataFrame, summary: DataFrame, engines: int = 10
) -> DataFrame:
    """Return the engines in ``summary`` with the lowest RUL. Null RUL values sort first."""
    engine_stats = fact.groupBy("engine_id").agg(
        F.max("cycle").alias("last_cycle"),
        F.min("rul_capped").alias("current_rul"),
        F.max("health_index").alias("peak_health_index"),
    )
    sort_keys = ["current_rul", "engine_id"]
    sorted_df = engine_stats.join(
        summary.select("engine_id", "failure_stage"), "engine_id"
    ).orderBy(*sort_keys)
    position = row_number().over(Window.orderBy(*sort_keys)).cast("long")
    return sorted_df.limit(engines).withColumn("list_position", position)


def anomaly_summary(log: DataFrame) -> DataFrame:
    """Count logged events and affected engines by anomaly type and severity, most frequent first."""
    counts = log.groupBy("anomaly_type", "severity").agg(
        count("*").alias("occurrences"),
        count_distinct("engine_id").alias("engines_affected"),
    )
    return counts.orderBy(desc("occurrences"), "anomaly_type", "severity")


def sensor_stats(fact: DataFrame, sensors: Sequence[str] = KEY_SENSORS) -> DataFrame:
    """Compute each sensor's min, max, mean and sample standard deviation in a single scan."""
    aggregations = {
        "min_val": "min({0})",
        "max_val": "max({0})",
        "avg_val": "avg({0})",
        "std_val": "std({0})",
    }
    return aggregate_per_column(fact, sensors, "sensor", aggregations).withColumns(
        {
            "avg_val": expr(round_half_away("avg_val", 2)),
            "std_val": expr(round_half_away("std_val", 3)),
        }
    )
