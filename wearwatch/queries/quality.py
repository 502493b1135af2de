"""Data profiling and integrity checks."""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.operators import checks, drift, estimates, loading, profiling
from wearwatch.operators.cleaning import HAS_VALID_KEYS
from wearwatch.schema import SPLITS
from wearwatch.sources.inputs import read_repartitioned, read_table


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each staged split and the number of rows that validation would drop."""
    split_dfs = {split: read_table(spark, data_dir, f"raw_{split}") for split in SPLITS}
    return profiling.build_dataset_overview(split_dfs)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each setting and sensor column before imputation."""
    return profiling.profile_nulls(
        read_table(spark, data_dir, "raw_train").filter(HAS_VALID_KEYS)
    )


def approx_sensor_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's quartiles and outlier clipping bounds in one pass."""
    return estimates.estimate_sensor_fences(
        read_repartitioned(spark, data_dir, "raw_train").filter(HAS_VALID_KEYS)
    )


def label_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range of the RUL labels and summary statistics for the health index."""
    return profiling.label_stats(read_table(spark, data_dir, "fact_readings"))


def stage_and_regime_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of readings per stage and per regime."""
    return profiling.stage_and_regime_counts(
        read_table(spark, data_dir, "fact_readings")
    )


def lifespan_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of engine lifespans."""
    return profiling.lifespan_histogram(read_table(spark, data_dir, "engine_summary"))


def sample_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the health curves of the first ten engines."""
    return profiling.sample_trajectories(read_table(spark, data_dir, "fact_readings"))


def sensor_rul_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sensors by their correlation with capped RUL."""
    return profiling.sensor_rul_correlation(
        read_table(spark, data_dir, "fact_readings")
    )


def sensor_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise sensor correlations to identify redundant sensors."""
    return profiling.compute_sensor_correlations(
        read_table(spark, data_dir, "fact_readings")
    )


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that would be null or duplicated if the pending export were appended as is."""
    fact_df, updates_df = (
        read_table(spark, data_dir, name) for name in ("fact_readings", "fact_updates")
    )
    return checks.key_violations(fact_df, updates_df)


def check_cycle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each engine's cycle sequence."""
    return checks.cycle_gaps(read_table(spark, data_dir, "fact_readings"))


def check_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the key columns of the fact table and the pending export."""
    fact_nulls_df, update_nulls_df = (
        checks.null_audit(read_table(spark, data_dir, name)).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name in ("fact_readings", "fact_updates")
    )
    return fact_nulls_df.union(update_nulls_df)


def check_rul_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings where RUL increased."""
    return checks.rising_rul(read_table(spark, data_dir, "fact_readings"))


def check_health_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose health index is outside [0, 1]."""
    return checks.health_out_of_range(read_table(spark, data_dir, "fact_readings"))


def check_summary_against_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the engine dimension against the fact table and return the mismatched engines."""
    fact_df, summary_df = (
        read_table(spark, data_dir, name)
        for name in ("fact_readings", "engine_summary")
    )
    return checks.find_summary_mismatches(fact_df, summary_df)


def measure_sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each sensor's drift between the pending export and the stored readings in the same stage."""
    fact_df, updates_df = (
        read_table(spark, data_dir, name) for name in ("fact_readings", "fact_updates")
    )
    return drift.compute_sensor_drift(fact_df, loading.get_latest_updates(updates_df))
