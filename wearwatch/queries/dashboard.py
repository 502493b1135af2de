"""Queries for the dashboard's data model, measures and page datasets."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wearwatch.operators import estimates
from wearwatch.operators.dashboard import deep_dive, maintenance, overview, sensors
from wearwatch.operators.features import REGIMES
from wearwatch.operators.measures import compute_measures
from wearwatch.operators.star import NO_FILTERS, Selection, StarModel
from wearwatch.plans.dashboard import (
    import_model,
    publish_for_managers,
    register_joined_views,
    refresh_pages,
)
from wearwatch.runtime.concurrency import run_concurrently
from wearwatch.sources.folder import Folder
from wearwatch.sources.inputs import read_repartitioned, read_table
from wearwatch.sources.marts import Marts

# Late-life readings in the middle regimes, for engines whose failure stage is Critical or Moderate.
LATE_LIFE = Selection(
    summary={"failure_stage": ["Critical", "Moderate"]},
    fact={"health_stage": ["Critical", "Severe"], "op_regime": ["mid_lo", "mid_hi"]},
)
WORN = Selection(fact={"health_stage": ["Critical", "Severe", "Moderate"]})


def _read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fact_readings")


def _read_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "engine_summary")


def _read_model(spark: SparkSession, data_dir: str) -> StarModel:
    return StarModel.of(_read_fact(spark, data_dir), _read_summary(spark, data_dir))


def import_dashboard_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the store to CSV marts, import them with explicit schemas and join readings to engines."""
    marts = Marts(Folder.of(spark, output))
    marts.write(
        read_repartitioned(spark, data_dir, "fact_readings"),
        _read_summary(spark, data_dir),
    )
    return register_joined_views(import_model(marts))


def refresh_dashboard_pages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
    selection: Selection = NO_FILTERS,
) -> DataFrame:
    """Rebuild the datasets for all four dashboard pages and return their row counts."""
    anomaly_log_df = read_table(spark, data_dir, "anomaly_log")
    return refresh_pages(
        _read_model(spark, data_dir),
        anomaly_log_df,
        Folder.of(spark, output),
        run_id,
        selection,
    )


def publish_manager_dashboards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
    scopes: Sequence[str] | None = REGIMES,
    selection: Selection = WORN,
) -> DataFrame:
    """Publish the four pages for each fleet manager's engines, filtered by ``selection``, and summarise each dataset."""
    anomaly_log_df = read_table(spark, data_dir, "anomaly_log")
    return publish_for_managers(
        _read_model(spark, data_dir),
        anomaly_log_df,
        Folder.of(spark, output),
        scopes,
        selection,
        run_id,
    )


def slice_selection(
    spark: SparkSession, data_dir: str, selection: Selection = LATE_LIFE
) -> DataFrame:
    """Return the summary, trend and fact rows that match the filters in ``selection``."""
    return _read_model(spark, data_dir).sliced(selection).listing()


def regime_scope(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    regime: str = "mid_lo",
) -> DataFrame:
    """Filter engines by primary regime, write their summary and trends, and return their readings."""
    scoped_model = _read_model(spark, data_dir).scoped_to(regime)
    folder = Folder.of(spark, output)
    output_tables = {
        "engine_summary": scoped_model.summary,
        "sensor_trends": scoped_model.trends,
    }
    run_concurrently(
        spark,
        [
            partial(folder.dataset(name).replace, df)
            for name, df in output_tables.items()
        ],
    )
    return scoped_model.fact


def measures_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all dashboard measures per operating regime."""
    return compute_measures(_read_model(spark, data_dir), by=["op_regime"])


def measures_for_selection(
    spark: SparkSession, data_dir: str, selection: Selection = LATE_LIFE
) -> DataFrame:
    """Compute all dashboard measures per primary regime, filtered by ``selection``."""
    return compute_measures(
        _read_model(spark, data_dir), selection=selection, by=["primary_regime"]
    )


def fleet_overview_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overview page's KPI cards for every combination of the stage and regime slicers."""
    return overview.cards(_read_fact(spark, data_dir), _read_summary(spark, data_dir))


def fleet_risk_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of at-risk engines for every combination of the stage and regime slicers."""
    return overview.risk_measures(
        _read_fact(spark, data_dir), _read_summary(spark, data_dir)
    )


def fleet_health_over_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet's mean health index over normalised life."""
    return overview.health_over_life(_read_fact(spark, data_dir))


def engine_vs_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each engine's lifespan and elapsed life with the fleet."""
    return overview.engines_against_fleet(
        _read_summary(spark, data_dir), _read_fact(spark, data_dir)
    )


def approx_engine_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a sketch per stage and regime, and use them to estimate distinct engine counts at every cube level."""
    sketches_df = estimates.engine_sketches(_read_fact(spark, data_dir))
    return estimates.estimate_engine_count_cube(
        Folder.of(spark, output).publish("engine_sketches", sketches_df)
    )


def engine_health_trend(
    spark: SparkSession, data_dir: str, engine_id: int | None = None
) -> DataFrame:
    """Return health curves with the alert threshold for all engines, or for one engine ordered by cycle."""
    return deep_dive.health_trend(_read_fact(spark, data_dir), engine_id)


def engine_sensor_panel(
    spark: SparkSession, data_dir: str, engine_id: int | None = None
) -> DataFrame:
    """Return sensor curves over normalised life for all engines, or for one engine ordered by cycle."""
    return deep_dive.sensor_panel(_read_fact(spark, data_dir), engine_id)


def engine_detail_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each engine's remaining useful life (RUL) countdown, cycles to critical and stage colour."""
    return deep_dive.detail_cards(_read_fact(spark, data_dir))


def degradation_rate_10cy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each engine's change in health index over its last ten cycles, for every stage slicer selection."""
    return deep_dive.degradation_by_stage_filter(_read_fact(spark, data_dir))


def anomaly_timeline(
    spark: SparkSession, data_dir: str, engine_id: int | None = None
) -> DataFrame:
    """Return logged anomalies numbered in cycle order, optionally filtered to one engine."""
    return deep_dive.anomaly_timeline(
        read_table(spark, data_dir, "anomaly_log"), engine_id
    )


def sensor_vs_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points for the scatter plot of sensor value against RUL."""
    return sensors.scatter_points(_read_fact(spark, data_dir))


def sample_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 500 readings per stage to keep the result small enough to plot."""
    return estimates.sample_per_stage(_read_fact(spark, data_dir))


def sensor_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the engine-by-sensor matrix of mean normalised values."""
    return sensors.heatmap(_read_fact(spark, data_dir))


def sensor_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's exact five-number summary per stage."""
    return sensors.boxplots(_read_fact(spark, data_dir))


def approx_sensor_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's five-number summary per stage and regime."""
    return estimates.estimate_sensor_boxplots(
        read_repartitioned(spark, data_dir, "fact_readings")
    )


def sensor_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean across engines over normalised life."""
    return sensors.trend_lines(_read_fact(spark, data_dir))


def maintenance_urgency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the engines due in each maintenance window."""
    return maintenance.urgency(_read_summary(spark, data_dir))


def fleet_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of engines in each stage over normalised life."""
    return maintenance.risk_trend(_read_fact(spark, data_dir))


def engines_nearing_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the engines that have come within 50 cycles of failure, worst final health first."""
    return maintenance.engines_nearing_failure(
        _read_fact(spark, data_dir), _read_summary(spark, data_dir)
    )
