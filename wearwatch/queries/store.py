"""Load, upsert and SQL-layer jobs on a store initialised from the input tables. The inputs are never modified."""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.plans import sql_layer, store_updates
from wearwatch.schema import KEYS
from wearwatch.sources.folder import Folder
from wearwatch.sources.inputs import read_export, read_table
from wearwatch.sources.store import Store


def _store_with(
    spark: SparkSession, data_dir: str, output: str | None, *names: str
) -> Store:
    store = Store(Folder.of(spark, output))
    store_updates.initialize_tables(
        store, {name: read_table(spark, data_dir, name) for name in names}
    )
    return store


def load_fact_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Insert the pending export, enforcing the fact table's key constraints, and return each row's outcome and new ID."""
    store = _store_with(spark, data_dir, output, "fact_readings")
    outcomes_df = store_updates.load_export(
        store, read_table(spark, data_dir, "fact_updates"), run_id
    )
    return outcomes_df.select("update_id", *KEYS, "outcome", "reading_id")


def upsert_fact_readings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Upsert the pending export into the fact table, keeping the latest version of each reading."""
    store = _store_with(spark, data_dir, output, "fact_readings")
    return store_updates.merge_updates(
        store, read_table(spark, data_dir, "fact_updates"), run_id
    )


def refresh_engine_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild the summary rows for engines affected by the pending export."""
    store = _store_with(spark, data_dir, output, "engine_summary")
    fact_df, updates_df = (
        read_table(spark, data_dir, name) for name in ("fact_readings", "fact_updates")
    )
    return store_updates.refresh_engines(store, fact_df, updates_df, run_id)


def append_anomaly_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Append events from both anomaly rules to the anomaly log and return the appended rows."""
    store = _store_with(spark, data_dir, output, "anomaly_log")
    return store_updates.log_anomalies(
        store, read_table(spark, data_dir, "fact_readings"), run_id
    )


def run_sql_layer(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load and audit the store, log anomalies, publish views, write reports and return each result's row count."""
    store = _store_with(
        spark, data_dir, output, "fact_readings", "engine_summary", "anomaly_log"
    )
    return sql_layer.run_sql_layer(store, run_id)


def apply_export_to_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
    export: str | None = None,
) -> DataFrame:
    """Merge an export, refresh affected engines, log anomalies and read the maintenance queue from a new session.

    ``output`` is the store location. ``export`` is an optional Parquet export to use instead of ``fact_updates``.
    """
    store = _store_with(
        spark, data_dir, output, "fact_readings", "engine_summary", "anomaly_log"
    )
    sql_layer.publish_views(store)
    updates_df = (
        read_export(spark, export)
        if export
        else read_table(spark, data_dir, "fact_updates")
    )
    store_updates.apply_export(store, updates_df, run_id)
    return spark.newSession().table(store.qualified("maintenance_queue"))
