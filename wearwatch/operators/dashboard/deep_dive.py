"""Datasets for the engine deep-dive page.

Functions with an ``engine_id`` argument return the whole fleet by default, or a single engine ordered by cycle
when it is set. The filter is pushed down to the scan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr, lit, when

from wearwatch.functions import bands
from wearwatch.functions.series import Series, nulls_last
from wearwatch.functions.skew import top_per_group
from wearwatch.operators.dashboard.overview import ALL
from wearwatch.operators.measures import compute_measures
from wearwatch.operators.star import StarModel
from wearwatch.operators.views import RATE_SPAN
from wearwatch.schema import INFORMATIVE_SENSORS, KEYS


def health_trend(fact: DataFrame, engine_id: int | None = None) -> DataFrame:
    """Return the health index per cycle, flagging values above the alert threshold."""
    trend_df = _filter_by_engine(fact.select(*KEYS, "health_index"), engine_id)
    return trend_df.withColumn(
        "above_alert_line", col("health_index") > bands.ALERT_LINE_HEALTH
    )


def sensor_panel(
    trends: DataFrame,
    engine_id: int | None = None,
    sensors: Sequence[str] = INFORMATIVE_SENSORS,
) -> DataFrame:
    """Unpivot to one series per sensor over normalised life. Null values are kept so the chart shows a gap."""
    return _filter_by_engine(trends, engine_id).unpivot(
        [*KEYS, "cycle_pct"], list(sensors), "sensor", "sensor_value"
    )


def _filter_by_engine(readings: DataFrame, engine_id: int | None) -> DataFrame:
    return (
        readings
        if engine_id is None
        else readings.filter(col("engine_id") == engine_id).orderBy("cycle")
    )


def detail_cards(fact: DataFrame) -> DataFrame:
    """Return each engine's average RUL, heuristic estimate of cycles to critical, and stage colour."""
    measure_names = [
        "avg_rul",
        "cycles_to_critical",
        "cycles_to_critical_text",
        "stage_color",
    ]
    return compute_measures(StarModel.of(fact), measure_names, by=["engine_id"])


def degradation_by_stage_filter(fact: DataFrame) -> DataFrame:
    """Compute each engine's health index change over its last ten cycles, for each stage slicer value.

    Both readings must match the slicer value and be exactly ten cycles apart.
    """
    group_cols = ["engine_id", "stage_filter"]
    valid_stage = when(col("health_stage").isin(*bands.STAGES), col("health_stage"))
    exploded_df = fact.select(
        *KEYS,
        "health_index",
        explode(array(lit(ALL), valid_stage)).alias("stage_filter"),
    )
    recent_df = top_per_group(
        exploded_df.filter("stage_filter IS NOT NULL"),
        group_cols,
        [desc("cycle")],
        RATE_SPAN + 1,
    )
    return (
        recent_df.withColumn(
            "last_cycle", F.max("cycle").over(Window.partitionBy(*group_cols))
        )
        .groupBy(*group_cols, "last_cycle")
        .agg(
            expr("max(if(cycle = last_cycle, health_index, NULL)) AS current_health"),
            expr(
                f"max(if(cycle = last_cycle - {RATE_SPAN}, health_index, NULL)) AS previous_health"
            ),
        )
        .withColumn("degradation_rate", expr("current_health - previous_health"))
    )


def anomaly_timeline(log: DataFrame, engine_id: int | None = None) -> DataFrame:
    """Number each engine's logged events, ordered by cycle (nulls last) and then by ``anomaly_id``."""
    engine_filter = (
        col("engine_id").isNotNull()
        if engine_id is None
        else col("engine_id") == engine_id
    )
    events_df = log.filter(engine_filter).select(
        "anomaly_id", *KEYS, "anomaly_type", "severity"
    )
    series = Series.of(
        events_df, ["engine_id"], [*nulls_last(col("cycle")), "anomaly_id"]
    )
    timeline_df = series.numbered("event_no").rows.select(
        "anomaly_id", "engine_id", "event_no", "cycle", "anomaly_type", "severity"
    )
    return timeline_df if engine_id is None else timeline_df.orderBy("event_no")
