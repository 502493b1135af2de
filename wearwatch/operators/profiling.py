"""Data profiling of staged and stored readings for exploratory analysis."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    least,
    lit,
    row_number,
    stddev_samp,
    try_divide,
)

from wearwatch.functions import sql_text
from wearwatch.functions.bands import STAGES
from wearwatch.functions.frames import create_local_df, aggregate_per_column
from wearwatch.functions.moments import Moments, moments_of
from wearwatch.operators.cleaning import invalid_key_reason
from wearwatch.schema import INFORMATIVE_SENSORS, SENSORS, SETTINGS


def build_dataset_overview(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Return the size of each staged split and the number of rows that would fail validation, by reason."""

    def summarize_split(split: str, staged_df: DataFrame) -> DataFrame:
        return staged_df.withColumn("fault", invalid_key_reason()).select(
            lit(split).alias("split"),
            expr("count(*) AS row_count"),
            lit(len(staged_df.drop("row_id").columns))
            .cast("long")
            .alias("column_count"),
            expr("count(DISTINCT engine_id) AS engine_count"),
            expr("count_if(fault = 'bad_cycle') AS bad_cycle_rows"),
            expr("count_if(fault = 'no_engine') AS no_engine_rows"),
            expr("count_if(fault IS NULL) AS valid_rows"),
        )

    return reduce(
        DataFrame.union,
        [summarize_split(split, staged_df) for split, staged_df in splits.items()],
    )


def profile_nulls(
    readings: DataFrame, columns: Sequence[str] = (*SETTINGS, *SENSORS)
) -> DataFrame:
    """Return the count and percentage of null or NaN values for each column that has any."""
    null_count_sql = f"count_if({sql_text.nan_to_null('{0}')} IS NULL)"
    counts = aggregate_per_column(
        readings,
        columns,
        "column_name",
        {"null_count": null_count_sql, "row_count": "count(*)"},
    )
    return counts.filter("null_count > 0").selectExpr(
        "column_name", "null_count", "100 * null_count / row_count AS null_pct"
    )


def label_stats(fact: DataFrame) -> DataFrame:
    """Return the min and max of the RUL labels, and the mean and standard deviation of the health index."""
    return fact.agg(
        F.min("rul").alias("min_rul"),
        F.max("rul").alias("max_rul"),
        F.min("rul_capped").alias("min_rul_capped"),
        F.max("rul_capped").alias("max_rul_capped"),
        avg("health_index").alias("mean_health"),
        stddev_samp("health_index").alias("std_health"),
    )


def stage_and_regime_counts(fact: DataFrame) -> DataFrame:
    """Return the count and share of readings per health stage and per regime, including stages with no readings."""
    pair_counts = fact.groupBy("health_stage", "op_regime").agg(
        count("*").alias("readings")
    )
    observed = pair_counts.unpivot(
        "readings", ["health_stage", "op_regime"], "column_name", "label"
    ).dropna()
    all_stages = create_local_df(
        fact.sparkSession,
        [(0, "health_stage", stage) for stage in STAGES],
        observed.schema,
    )
    counts = (
        observed.union(all_stages)
        .groupBy("column_name", "label")
        .agg(F.sum("readings").alias("readings"))
    )
    share = try_divide(
        "readings", F.sum("readings").over(Window.partitionBy("column_name"))
    )
    return counts.withColumn("share", coalesce(share, lit(0.0))).orderBy(
        "column_name", desc("readings"), "label"
    )


def lifespan_histogram(summary: DataFrame, bins: int = 30) -> DataFrame:
    """Count engines in equal-width bins of ``total_rul``, including empty bins.

    Bins include their lower edge and exclude their upper edge, except for the last, which includes both.
    """
    lifespans = summary.select("total_rul").dropna()
    low, high = lifespans.agg(F.min("total_rul"), F.max("total_rul")).first()
    schema = "bin_no long, bin_start double, bin_end double"
    if low is None:
        return create_local_df(summary.sparkSession, [], f"{schema}, engine_count long")
    if low == high:
        low, high = low - 0.5, high + 0.5
    edges = [low + i * (high - low) / bins for i in range(bins + 1)]
    bins_df = create_local_df(
        summary.sparkSession, zip(range(1, bins + 1), edges, edges[1:]), schema
    )
    bin_no = least(floor(bins * (col("total_rul") - low) / (high - low)) + 1, lit(bins))
    counts = lifespans.groupBy(bin_no.alias("bin_no")).agg(
        count("*").alias("engine_count")
    )
    return (
        bins_df.join(counts, "bin_no", "left")
        .fillna({"engine_count": 0})
        .orderBy("bin_no")
    )


def sample_trajectories(fact: DataFrame, engines: int = 10) -> DataFrame:
    """Return the full health trajectories of the engines with the lowest IDs."""
    engine_rows = fact.select("engine_id").distinct().orderBy("engine_id").take(engines)
    sampled_df = fact.filter(
        col("engine_id").isin([row.engine_id for row in engine_rows])
    )
    return sampled_df.select("engine_id", "cycle", "cycle_pct", "health_index")


def sensor_rul_correlation(
    fact: DataFrame, sensors: Sequence[str] = INFORMATIVE_SENSORS
) -> DataFrame:
    """Rank sensors by their absolute Pearson correlation with ``rul_capped``.

    Missing values are dropped pairwise. The correlation is null if either column is constant in the remaining rows.
    """
    unpivoted_df = fact.unpivot("rul_capped", list(sensors), "sensor", "value")
    pair_stats = (
        unpivoted_df.dropna()
        .groupBy("sensor")
        .agg(
            expr("count(*) AS pair_count"),
            expr(
                "min(value) < max(value) AND min(rul_capped) < max(rul_capped) AS varies"
            ),
            expr("covar_pop(value, rul_capped) AS covariance"),
            expr("stddev_pop(value) * stddev_pop(rul_capped) AS spread"),
        )
    )
    sensors_df = create_local_df(fact.sparkSession, zip(sensors), "sensor string")
    correlations = sensors_df.join(broadcast(pair_stats), "sensor", "left").selectExpr(
        "sensor",
        "coalesce(pair_count, 0) AS pair_count",
        "if(varies, try_divide(covariance, spread), NULL) AS pearson_r",
    )
    # The broadcast and the unpartitioned window are safe because there is only one row per sensor.
    rank_window = Window.orderBy(F.abs("pearson_r").desc_nulls_last(), "sensor")
    return correlations.withColumn(
        "strength_rank", row_number().over(rank_window).cast("long")
    )


def compute_sensor_correlations(
    fact: DataFrame, sensors: Sequence[str] = INFORMATIVE_SENSORS
) -> DataFrame:
    """Return each sensor pair's Pearson correlation over pairwise-complete rows, or null if either is constant."""
    moments = moments_of(fact, sensors) or Moments.of(np.empty((len(sensors), 0)))
    corr_matrix = moments.correlation()
    rows = [
        (sensors[i], sensors[j], int(moments.counts[i, j]), float(corr_matrix[i, j]))
        for i, j in combinations(range(len(sensors)), 2)
    ]
    pairs_df = create_local_df(
        fact.sparkSession,
        rows,
        "sensor_a string, sensor_b string, pair_count long, r double",
    )
    return pairs_df.withColumn("pearson_r", expr(sql_text.nan_to_null("r"))).drop("r")
