"""Prognostics for in-service engines: trend forecasts, survival curves and nearest-neighbour history matching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, when

from wearwatch.functions import sql_text
from wearwatch.functions.bands import CRITICAL_HEALTH
from wearwatch.functions.neighbours import AXES, find_nearest_neighbours
from wearwatch.functions.series import Series, with_cycle_lags
from wearwatch.functions.skew import join_engines, top_per_group
from wearwatch.operators.anomalies import failure_cycle
from wearwatch.operators.measures import RECENT_CYCLES
from wearwatch.runtime.sizing import materialize_if_large
from wearwatch.schema import KEYS

MIN_TREND_POINTS = 5

# A signature is a feature vector of the current health index and its values at these cycle lags.
SIGNATURE_OFFSETS = (10, 20)

# Floating-point tolerance for slopes and threshold comparisons.
_EPSILON = 1e-9


def forecast_threshold(
    fact: DataFrame, threshold: float = CRITICAL_HEALTH
) -> DataFrame:
    """Forecast each engine's cycles until ``threshold`` from a linear fit of its recent health indices in [0, 1].

    The forecast is 0 if the fitted value has already reached the threshold. Otherwise it is null if the slope
    is not positive. Engines with too few points always get null.
    """
    readings = fact.select(*KEYS, "health_index")
    recent_df = top_per_group(
        readings, ["engine_id"], [desc("cycle")], RECENT_CYCLES + 1
    )
    recent_df = recent_df.withColumn(
        "last_cycle", F.max("cycle").over(Window.partitionBy("engine_id"))
    )
    health_expr = f"if(cycle >= last_cycle - {RECENT_CYCLES} AND health_index BETWEEN 0 AND 1, health_index, NULL)"
    trends_df = recent_df.groupBy("engine_id", "last_cycle").agg(
        expr(f"count({health_expr}) AS point_count"),
        expr(f"regr_slope({health_expr}, cycle - last_cycle) AS slope"),
        expr(f"regr_intercept({health_expr}, cycle - last_cycle) AS fitted_health"),
    )
    has_min_points = col("point_count") >= MIN_TREND_POINTS
    slope = col("slope")
    health = col("fitted_health")
    trends_df = trends_df.withColumns(
        {
            "slope": when(
                has_min_points, when(F.abs(slope) < _EPSILON, 0.0).otherwise(slope)
            ),
            "fitted_health": when(has_min_points, health),
        }
    )
    cycles_to_threshold = when(health >= threshold - _EPSILON, 0.0).when(
        slope > 0, (threshold - health) / slope
    )
    return trends_df.withColumn("cycles_to_threshold", cycles_to_threshold)


def fit_survival_curves(fact: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival probability at each failure cycle, per primary regime.

    In-service engines are right-censored at their last reading. Engines with an unknown regime form one group.
    """
    lifetimes_df = fact.groupBy("engine_id").agg(
        failure_cycle(), F.max("cycle").alias("last_cycle")
    )
    event_counts_df = (
        lifetimes_df.join(
            summary_df.select("engine_id", "primary_regime"), "engine_id", "left"
        )
        .groupBy(
            "primary_regime", coalesce("failure_cycle", "last_cycle").alias("cycle")
        )
        .agg(count("*").alias("leaving"), count("failure_cycle").alias("failures"))
    )
    removed_count = col("leaving")
    survival_series = (
        Series.of(materialize_if_large(event_counts_df), ["primary_regime"], ["cycle"])
        .sums(running={"gone": removed_count}, whole={"engines": removed_count})
        .transform(
            lambda df: df.withColumn("at_risk", expr("engines - gone + leaving"))
        )
        .sums(running={"log_survival": expr("coalesce(log1p(-failures / at_risk), 0)")})
    )
    return survival_series.rows.filter("failures > 0").selectExpr(
        "primary_regime",
        "cycle",
        "at_risk",
        "failures",
        "if(failures = at_risk, 0D, exp(log_survival)) AS survival",
    )


def find_similar_histories(fact: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Find the failed-engine readings whose signatures are nearest to each in-service engine's latest signature."""
    failed_df = fact.filter("rul = 0").select("engine_id").distinct()
    current_col, *lag_cols = AXES
    readings = fact.selectExpr(
        *KEYS, "rul_capped", f"health_index AS {current_col}"
    ).filter(sql_text.is_finite(current_col))

    def build_signatures(join_type: str) -> DataFrame:
        lags = dict(zip(lag_cols, SIGNATURE_OFFSETS, strict=True))
        return with_cycle_lags(
            join_engines(readings, failed_df, join_type), current_col, lags
        ).dropna(subset=lag_cols)

    queries_df = top_per_group(
        build_signatures("left_anti").drop("rul_capped"), ["engine_id"], [desc("cycle")]
    )
    candidates_df = build_signatures("left_semi").filter("rul_capped IS NOT NULL")
    rename_map = {
        "engine_id": "match_engine_id",
        "cycle": "match_cycle",
        "rul_capped": "match_rul",
    }
    return find_nearest_neighbours(
        queries_df, candidates_df.withColumnsRenamed(rename_map), num_neighbours
    )
