"""Datasets for the fleet overview dashboard page."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, expr, when

from wearwatch.functions import bands
from wearwatch.functions.frames import create_local_df
from wearwatch.operators import measures
from wearwatch.operators.features import REGIMES
from wearwatch.operators.labels import last_cycles

# Slicer value that applies no filter.
ALL = "ALL"
_SLICERS = ["stage_filter", "regime_filter"]


def cards(fact: DataFrame, summary: DataFrame) -> DataFrame:
    """Return the KPI card values for every combination of the stage and regime slicers.

    ``critical_engines`` ignores the stage slicer, and ``total_engines`` ignores both slicers.
    """
    return _aggregate_slicer_states(fact, summary).select(
        *_SLICERS,
        "total_engines",
        _count_across_stages("critical").alias("critical_engines"),
        "fleet_health_score",
        "avg_rul",
        "readings",
    )


def risk_measures(fact: DataFrame, summary: DataFrame) -> DataFrame:
    """Return the at-risk engine count and fleet risk share for every slicer combination.

    The risk share ignores the stage slicer.
    """
    states = _aggregate_slicer_states(fact, summary).withColumn(
        "endangered", _count_across_stages("endangered")
    )
    share = measures.risk_share("endangered", "total_engines")
    return states.select(*_SLICERS, "engines_at_risk", share.alias("fleet_risk_pct"))


def _aggregate_slicer_states(fact: DataFrame, summary: DataFrame) -> DataFrame:
    """Aggregate all slicer combinations in one scan, pre-aggregating per engine before exploding the rows."""

    def valid_or_null(name: str, allowed_values: tuple[str, ...]) -> Column:
        return when(col(name).isin(*allowed_values), col(name)).alias(name)

    partials = fact.groupBy(
        "engine_id",
        valid_or_null("health_stage", bands.STAGES),
        valid_or_null("op_regime", REGIMES),
    ).agg(
        expr("count(*) AS readings"),
        expr("sum(rul_capped) AS rul_sum"),
        expr("count(rul_capped) AS rul_count"),
        expr("sum(health_index) AS health_sum"),
        expr("count(health_index) AS health_count"),
        expr(f"bool_or({measures.IS_AT_RISK}) AS is_at_risk"),
    )
    for slicer, name in zip(_SLICERS, ["health_stage", "op_regime"], strict=True):
        partials = partials.withColumn(
            slicer, expr(f"explode(array('{ALL}', {name}))")
        ).filter(f"{slicer} IS NOT NULL")
    aggregates = partials.groupBy(*_SLICERS).agg(
        expr("sum(readings) AS readings"),
        expr("try_divide(sum(rul_sum), sum(rul_count)) AS avg_rul"),
        expr("try_divide(sum(health_sum), sum(health_count)) AS fleet_health_score"),
        expr("count(DISTINCT if(is_at_risk, engine_id, NULL)) AS engines_at_risk"),
        expr(
            f"count(DISTINCT if({measures.IS_CRITICAL}, engine_id, NULL)) AS critical"
        ),
        expr(
            f"count(DISTINCT if({measures.IS_CRITICAL_OR_SEVERE}, engine_id, NULL)) AS endangered"
        ),
    )
    combinations = product([ALL, *bands.STAGES], [ALL, *REGIMES])
    states = create_local_df(
        fact.sparkSession, combinations, "stage_filter string, regime_filter string"
    )
    # Safe to broadcast: there is at most one row per slicer combination.
    return (
        states.join(broadcast(aggregates), _SLICERS, "left")
        .fillna(0, ["readings", "engines_at_risk", "critical", "endangered"])
        .withColumn("total_engines", summary.agg(F.count("engine_id")).scalar())
    )


def _count_across_stages(count: str) -> Column:
    """Return an engine count without the stage filter. The unfiltered count is the maximum for its regime."""
    return F.max(count).over(Window.partitionBy("regime_filter"))


def health_over_life(fact: DataFrame) -> DataFrame:
    """Return the mean health index per normalised life bucket, weighting all readings equally."""
    return fact.groupBy(bands.life_bucket()).agg(
        F.count("*").alias("readings"), avg("health_index").alias("fleet_health_score")
    )


def engines_against_fleet(summary: DataFrame, fact: DataFrame) -> DataFrame:
    """Return each engine's risk scatter point, lifespan relative to the fleet mean, and percentage of life elapsed."""
    fleet_avg_rul = summary.agg(avg("total_rul")).scalar()
    return summary.join(last_cycles(fact), "engine_id", "left").select(
        "engine_id",
        "total_rul",
        "final_health",
        "failure_stage",
        (col("total_rul") - fleet_avg_rul).alias("rul_vs_fleet_avg"),
        measures.life_elapsed_pct("last_cycle", "max_cycle").alias("life_elapsed_pct"),
    )
