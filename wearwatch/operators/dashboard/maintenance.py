"""Datasets for the maintenance scheduling dashboard page."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by

from wearwatch.functions import bands
from wearwatch.functions.series import nulls_last, add_row_numbers
from wearwatch.runtime.sizing import materialize_if_large


def urgency(summary: DataFrame) -> DataFrame:
    """Count the engines due in each maintenance window."""
    prioritised = bands.with_priority(summary, "final_health")
    return prioritised.groupBy("maintenance_window", "priority_rank").agg(
        count("*").alias("engine_count")
    )


def risk_trend(fact: DataFrame) -> DataFrame:
    """Return the percentage of engines in each health stage per normalised life bucket.

    Each engine is counted once per bucket, using its latest stage in that bucket, so each bucket sums to 100.
    """
    latest_stages = (
        fact.filter("cycle_pct IS NOT NULL")
        .groupBy("engine_id", bands.life_bucket())
        .agg(max_by("health_stage", "cycle").alias("health_stage"))
    )
    counts = latest_stages.groupBy("life_pct_bucket", "health_stage").agg(
        count("*").alias("engine_count")
    )
    bucket_total = F.sum("engine_count").over(Window.partitionBy("life_pct_bucket"))
    return counts.withColumn("engine_pct", 100 * col("engine_count") / bucket_total)


def engines_nearing_failure(fact: DataFrame, summary: DataFrame) -> DataFrame:
    """List the engines in the summary whose RUL has dropped below the severe threshold, worst health first."""
    low_rul_ids = (
        fact.filter(col("rul_capped") < bands.SEVERE_RUL).select("engine_id").distinct()
    )
    engines = summary.join(low_rul_ids, "engine_id").select(
        "engine_id", "total_rul", "final_health", "failure_stage"
    )
    sort_keys = [*nulls_last(-col("final_health")), "engine_id"]
    return add_row_numbers(
        materialize_if_large(engines), sort_keys, "list_position"
    ).orderBy(*sort_keys)
