"""Streaming jobs that process all available data and then stop. They resume when rerun with the same ``output``."""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.operators.features import compute_finite_ranges
from wearwatch.schema import INFORMATIVE_SENSORS
from wearwatch.sources.folder import Folder
from wearwatch.sources.inputs import read_repartitioned, read_table, stream_table
from wearwatch.streaming import alerts, engines, ingest


def stream_ingest_raw_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage incoming raw lines and count them by file and outcome."""
    job = ingest.RawLineIngest(Folder.of(spark, output))
    return job.catch_up(stream_table(spark, data_dir, "raw_lines"))


def stream_score_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score incoming test readings using sensor ranges from the fact table."""
    sensor_ranges = compute_finite_ranges(
        read_table(spark, data_dir, "fact_readings"), INFORMATIVE_SENSORS
    )
    job = ingest.LiveScores(Folder.of(spark, output), sensor_ranges)
    return job.catch_up(stream_table(spark, data_dir, "raw_test"))


def stream_upsert_fact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming updates into the fact table. An older version never overwrites a newer one."""
    job = ingest.FactUpserts(
        Folder.of(spark, output), read_repartitioned(spark, data_dir, "fact_readings")
    )
    return job.catch_up(stream_table(spark, data_dir, "fact_updates"))


def stream_rolling_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each engine's current rolling sensor means and standard deviations."""
    job = engines.RollingFeatures(Folder.of(spark, output))
    return job.catch_up(stream_table(spark, data_dir, "fact_readings"))


def stream_maintenance_queue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each engine's latest health, stage and maintenance priority."""
    job = engines.LiveMaintenanceQueue(
        Folder.of(spark, output), read_table(spark, data_dir, "anomaly_log")
    )
    return job.catch_up(stream_table(spark, data_dir, "fact_readings"))


def stream_cycle_gaps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor each engine's readings for missing cycles."""
    job = engines.CycleGapMonitor(Folder.of(spark, output))
    return job.catch_up(stream_table(spark, data_dir, "fact_readings"))


def stream_rapid_degradation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit rapid-degradation alerts as readings arrive."""
    job = alerts.RapidDegradationAlerts(Folder.of(spark, output))
    return job.catch_up(stream_table(spark, data_dir, "fact_readings"))


def stream_critical_entries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one alert per engine that reaches critical RUL and is not already covered by the anomaly log."""
    job = alerts.CriticalRulAlerts(
        Folder.of(spark, output), read_table(spark, data_dir, "anomaly_log")
    )
    return job.catch_up(stream_table(spark, data_dir, "fact_readings"))


def stream_daily_anomaly_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the anomaly summary by detection date."""
    job = alerts.DailyAnomalyCounts(Folder.of(spark, output))
    return job.catch_up(stream_table(spark, data_dir, "anomaly_log"))
