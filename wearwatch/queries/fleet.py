"""Anomaly detection, views and reports over the stored fleet data."""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.operators import anomalies, policies, reports, views
from wearwatch.operators.summary import summarise_engines
from wearwatch.sources.inputs import read_table


def anomaly_rapid_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings whose health index rose by more than 0.10 within five cycles."""
    return anomalies.detect_rapid_degradation(
        read_table(spark, data_dir, "fact_readings")
    )


def anomaly_critical_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings with RUL below 25 cycles that are not already covered by the anomaly log."""
    fact_df, anomaly_log_df = (
        read_table(spark, data_dir, name) for name in ("fact_readings", "anomaly_log")
    )
    return anomalies.detect_critical_rul(fact_df, anomaly_log_df)


def alert_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead time in cycles from each rule's first alert to engine failure."""
    return anomalies.compute_alert_lead_times(
        read_table(spark, data_dir, "fact_readings")
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each engine's consecutive readings into episodes by alert level, to show escalation and flapping."""
    return anomalies.build_alert_episodes(read_table(spark, data_dir, "fact_readings"))


def rebuild_engine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the engine dimension using only the fact table."""
    return summarise_engines(read_table(spark, data_dir, "fact_readings"))


def fleet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet's size, lifespans, worst-stage counts and mean health."""
    return views.fleet_kpis(read_table(spark, data_dir, "engine_summary"))


def health_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each engine's health trajectory, with an alert level per reading."""
    return views.health_trajectory(read_table(spark, data_dir, "fact_readings"))


def sensor_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile seven sensors and the health index over normalised life."""
    return views.sensor_degradation(read_table(spark, data_dir, "fact_readings"))


def regime_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare operating regimes by engine count, RUL and health."""
    return views.regime_analysis(read_table(spark, data_dir, "fact_readings"))


def maintenance_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every engine with its maintenance priority, window and number of logged anomalies."""
    summary_df, anomaly_log_df = (
        read_table(spark, data_dir, name) for name in ("engine_summary", "anomaly_log")
    )
    return views.maintenance_queue(summary_df, anomaly_log_df)


def degradation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's change in health index over the preceding ten readings."""
    return views.degradation_rate(read_table(spark, data_dir, "fact_readings"))


def stage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of readings across health stages."""
    return reports.stage_distribution(read_table(spark, data_dir, "fact_readings"))


def closest_to_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten engines with the lowest RUL."""
    fact_df, summary_df = (
        read_table(spark, data_dir, name)
        for name in ("fact_readings", "engine_summary")
    )
    return reports.closest_to_failure(fact_df, summary_df)


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged anomalies and affected engines by type and severity."""
    return reports.anomaly_summary(read_table(spark, data_dir, "anomaly_log"))


def sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, mean and dispersion of five key sensors."""
    return reports.sensor_stats(read_table(spark, data_dir, "fact_readings"))


def compare_maintenance_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest predictive and fixed-interval maintenance on failed engines, with 100 settings per policy."""
    return policies.compare_policies(read_table(spark, data_dir, "fact_readings"))
