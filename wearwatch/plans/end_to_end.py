"""End-to-end pipeline, from raw text files to the maintenance queue."""

from functools import partial

from pyspark.sql import DataFrame

from wearwatch.functions.frames import conform_to_schema
from wearwatch.operators.views import maintenance_priorities
from wearwatch.plans import sql_layer, store_updates
from wearwatch.plans.preparation import MASTER_TABLE, PreparedFleet
from wearwatch.plans.staging import stage_lines, validate_staged
from wearwatch.runtime.concurrency import run_concurrently
from wearwatch.runtime.scratch import scratch_scope
from wearwatch.schema import FACT_UPDATES, STAGED_READINGS
from wearwatch.settings import DEFAULTS, FeatureSettings
from wearwatch.sources.dataset import PARQUET, FileFormat
from wearwatch.sources.folder import Folder
from wearwatch.sources.marts import Marts
from wearwatch.sources.raw_files import read_raw_files
from wearwatch.sources.store import Store


def run_all_stages(
    source: str | DataFrame,
    output: Folder,
    run_id: str | None = None,
    settings: FeatureSettings = DEFAULTS,
    master_format: FileFormat = PARQUET,
) -> DataFrame:
    """Stage, clean, load and audit the training data, log anomalies and return the maintenance priorities.

    ``source`` is a folder of raw files or a DataFrame of their lines. Stages pass data through the datasets they
    write under ``output``, so an interrupted run resumes after the last completed stage.
    """
    marts = Marts(output / "marts")
    store = Store(output / "store")
    with output.run_of("all_stages", run_id, source, settings, master_format) as run:
        readings = _run_staging(source, output / "staging", run)
        master = output.dataset(MASTER_TABLE)
        if not (master.holds(run) and marts.hold(run)):
            with scratch_scope():
                fleet = PreparedFleet.of(readings, settings)
                export_master = partial(fleet.export_master, output, run, master_format)
                run_concurrently(
                    output.spark,
                    [export_master, partial(fleet.export_marts, marts, run)],
                )
        _load_store(store, master.read(), marts, run)
        serving_tasks = [
            partial(sql_layer.audit, store, run),
            partial(store_updates.log_anomalies, store, store.fact.read(), run),
            partial(sql_layer.publish_views, store),
        ]
        run_concurrently(output.spark, serving_tasks)
    return maintenance_priorities(store.summary.read(), store.log.read())


def _run_staging(source: str | DataFrame, staging: Folder, run_id: str) -> DataFrame:
    readings = staging.dataset("train_readings", STAGED_READINGS)
    if not readings.holds(run_id):
        with scratch_scope():
            lines = (
                read_raw_files(staging.spark, source)
                if isinstance(source, str)
                else source
            )
            valid_df = validate_staged(
                stage_lines(lines, staging, run_id), staging, run_id
            )
            readings.replace(
                valid_df.filter("split = 'train'").withColumnRenamed(
                    "line_id", "row_id"
                ),
                run_id,
            )
    return readings.read()


def _load_store(store: Store, master_df: DataFrame, marts: Marts, run_id: str) -> None:
    if not store.fact.holds(run_id):
        # The master table's row_id preserves source line order, the tiebreaker for duplicate (engine_id, cycle) keys.
        export_df = conform_to_schema(
            master_df.withColumnRenamed("row_id", "update_id"), FACT_UPDATES
        )
        with scratch_scope():
            store_updates.load_export(store, export_df, run_id)
    if not store.summary.holds(run_id):
        store_updates.load_summary(store, marts.read("engine_summary"), run_id)
