"""Sensor distribution drift between stored and newly exported readings."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, posexplode

from wearwatch.functions.bands import STAGES
from wearwatch.functions.frames import create_local_df
from wearwatch.functions.series import Series
from wearwatch.runtime.sizing import materialize_if_large
from wearwatch.schema import INFORMATIVE_SENSORS


def compute_sensor_drift(
    stored: DataFrame, new: DataFrame, sensors: Sequence[str] = INFORMATIVE_SENSORS
) -> DataFrame:
    """Compare the stored and new value distributions per sensor and stage. Nulls are ignored.

    ``ks_distance`` is the exact two-sample Kolmogorov-Smirnov distance, and ``outside_count`` counts the new values
    outside the stored range. Both are null if either sample is empty. Duplicate values are pre-aggregated before
    the shuffle, and both empirical CDFs are computed with a distributed cumulative sum.
    """

    def unpivot_sensors(df: DataFrame, is_new: bool) -> DataFrame:
        values = posexplode(array(*sensors)).alias("number", "value")
        valid_readings = df.filter(col("health_stage").isin(*STAGES))
        return valid_readings.select("health_stage", lit(is_new).alias("new"), values)

    group_keys = ["number", "health_stage"]
    values = (
        unpivot_sensors(stored, False)
        .union(unpivot_sensors(new, True))
        .filter("value IS NOT NULL")
    )
    counts = values.groupBy(*group_keys, "value").agg(
        expr("count_if(NOT new) AS stored"), expr("count_if(new) AS new")
    )
    cumulative_counts = Series.of(
        materialize_if_large(counts), group_keys, ["value"]
    ).sums(
        running={"stored_upto": col("stored"), "new_upto": col("new")},
        whole={"stored_total": col("stored"), "new_total": col("new")},
    )
    is_outside = "stored_upto = 0 OR stored_upto - stored = stored_total"
    metrics = cumulative_counts.rows.groupBy(*group_keys).agg(
        expr("sum(stored) AS stored_count"),
        expr("sum(new) AS new_count"),
        expr("try_divide(sum(value * stored), sum(stored)) AS stored_mean"),
        expr("try_divide(sum(value * new), sum(new)) AS new_mean"),
        expr(
            "max(abs(try_divide(stored_upto, stored_total) - try_divide(new_upto, new_total))) AS ks_distance"
        ),
        expr(
            f"sum(if({is_outside}, new, 0)) FILTER (WHERE stored_total > 0 AND new_total > 0) AS outside_count"
        ),
    )
    combinations = [
        (index, sensor, stage)
        for (index, sensor), stage in product(enumerate(sensors), STAGES)
    ]
    all_groups = create_local_df(
        stored.sparkSession,
        combinations,
        "number int, sensor string, health_stage string",
    )
    drift = all_groups.join(metrics, group_keys, "left").fillna(
        0, ["stored_count", "new_count"]
    )
    return drift.select("sensor", *metrics.drop("number").columns)
