"""Jobs that update the store. Each modifies its target table in a single atomic write, as its last step."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wearwatch.operators import loading
from wearwatch.operators.anomalies import build_new_log_rows
from wearwatch.operators.checks import require_unique_keys
from wearwatch.operators.summary import refresh_summary
from wearwatch.runtime.concurrency import run_concurrently
from wearwatch.runtime.scratch import scratch_scope
from wearwatch.runtime.sizing import materialize_if_large, estimate_scan_tasks
from wearwatch.sources.store import Store


def initialize_tables(store: Store, seed_data: Mapping[str, DataFrame]) -> None:
    """Seed the given tables with rows that already have IDs and keys. Previously written tables are skipped."""

    def seed_table(name: str) -> None:
        table, df = store.tables[name], seed_data[name]
        if not table.parts():
            table.replace(
                loading.cluster_by_engine(df, estimate_scan_tasks(df))
                if table is store.fact
                else df
            )

    run_concurrently(store.spark, [partial(seed_table, name) for name in seed_data])


def load_export(
    store: Store, export_df: DataFrame, run_id: str | None = None
) -> DataFrame:
    """Insert an export's new readings, quarantine the rest, and return every row with its outcome.

    Outcomes are computed once and persisted to ``load_outcomes``. Existing rows are never updated, so reloading the
    same export inserts nothing.
    """
    outcomes_table = store.folder.table("load_outcomes")
    with store.folder.run_of("load", run_id, export_df) as run, scratch_scope():
        if not outcomes_table.holds(run):
            outcomes_table.replace(
                loading.classify_inserts(
                    store.fact.read(), export_df
                ).sortWithinPartitions("outcome"),
                run,
            )
        outcomes = outcomes_table.written_by(run)
        store.quarantine.append(outcomes.filter("outcome != 'inserted'"), run)
        store.fact.append(
            loading.cluster_by_engine(outcomes.filter("outcome = 'inserted'")), run
        )
    return outcomes


def load_summary(store: Store, summary: DataFrame, run_id: str | None = None) -> None:
    """Overwrite the engine dimension. Raise before writing if ``summary`` has a null or duplicate ``engine_id``."""
    require_unique_keys(summary, ["engine_id"], "The engine summary")
    store.summary.replace(summary, run_id)


def merge_updates(
    store: Store, updates: DataFrame, run_id: str | None = None
) -> DataFrame:
    """Upsert the latest update for each engine and cycle, and return the fact table with a ``merge_action`` column.

    Only files that contain an updated reading are rewritten. Updates with a null key are quarantined.
    """

    def apply_changes(existing_df: DataFrame, changes: DataFrame) -> DataFrame:
        return loading.upsert_changes(
            existing_df.withColumn("merge_action", lit("kept")), changes
        )

    with store.folder.run_of("merge", run_id, updates) as run, scratch_scope():
        rejected_df = updates.filter(loading.HAS_NULL_KEY).selectExpr(
            "*", "'null_key' AS outcome"
        )
        store.quarantine.append(rejected_df, _merge_id(run))
        store.fact.patch(
            partial(loading.merge_changes, updates=updates),
            apply_changes,
            _merge_id(run),
        )
    return store.fact.read_noted("merge_action", _merge_id(run)).fillna(
        {"merge_action": "kept"}
    )


def refresh_engines(
    store: Store, fact: DataFrame, updates: DataFrame, run_id: str | None = None
) -> DataFrame:
    """Recompute the summary rows for the engines in ``updates``, and return the table with a ``refreshed`` flag.

    The refresh is idempotent, and its result is the same whether or not the updates have already been merged into
    ``fact``.
    """
    changes = materialize_if_large(loading.get_latest_updates(updates))
    store.summary.replace(
        refresh_summary(store.summary.read(), fact, changes), _merge_id(run_id)
    )
    affected_engines = changes.selectExpr("engine_id", "true AS refreshed").distinct()
    return (
        store.summary.read()
        .join(affected_engines, "engine_id", "left")
        .fillna({"refreshed": False})
    )


def log_anomalies(
    store: Store, fact: DataFrame, run_id: str | None = None, skip_logged: bool = False
) -> DataFrame:
    """Run both anomaly rules on ``fact``, append the detected events to the log and read them back."""
    with store.folder.run_of("log", run_id, fact, skip_logged) as run, scratch_scope():
        if not store.log.holds(run):
            store.log.append(
                build_new_log_rows(fact, store.log.read(), skip_logged), run
            )
    return store.log.written_by(run)


def apply_export(store: Store, updates: DataFrame, run_id: str | None = None) -> None:
    """Merge an export, refresh the affected engine summaries and log anomalies for the full merged table."""
    with store.folder.run_of("apply", run_id, updates) as run, scratch_scope():
        merge_updates(store, updates, run)
        fact = store.fact.read()
        tasks = [
            partial(refresh_engines, store, fact, updates, run),
            partial(log_anomalies, store, fact, run),
        ]
        run_concurrently(store.spark, tasks)


def _merge_id(run_id: str | None) -> str | None:
    """Return a merge-specific write ID, so a merge is not mistaken for a completed load with the same run ID."""
    return run_id and f"{run_id}.merge"
