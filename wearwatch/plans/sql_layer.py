"""Recurring store job: run data quality checks, log anomalies, publish views and write reports."""

from functools import partial

from pyspark.sql import DataFrame

from wearwatch.functions.frames import create_local_df
from wearwatch.operators import checks, reports, views
from wearwatch.plans.store_updates import log_anomalies
from wearwatch.runtime.concurrency import run_concurrently
from wearwatch.sources.store import Store, define_view

CHECKS = {
    "check_duplicates": checks.key_violations,
    "check_cycle_gaps": checks.cycle_gaps,
    "check_nulls": checks.null_audit,
    "check_rul_monotonic": checks.rising_rul,
    "check_health_range": checks.health_out_of_range,
}

# An alias for each view, with the prefix that reporting tools expect.
VIEW_ALIASES = {
    "fleet_kpis": "vw_fleet_kpis",
    "health_trajectory": "vw_engine_health_trajectory",
    "sensor_degradation": "vw_sensor_degradation",
    "regime_analysis": "vw_regime_analysis",
    "maintenance_queue": "vw_maintenance_queue",
    "degradation_rate": "vw_degradation_rate",
}


def run_sql_layer(store: Store, run_id: str | None = None) -> DataFrame:
    """Run the full job and return the ``kind``, ``name`` and ``row_count`` of each table, check, view and report.

    Views and reports include the newly logged anomalies. Failed checks do not abort the run or modify any table.
    """
    fact = store.fact.read()
    with store.folder.run_of("sql_layer", run_id, fact, store.summary.read()) as run:
        check_dfs, _ = run_concurrently(
            store.spark,
            [partial(audit, store, run), partial(log_anomalies, store, fact, run)],
        )
        _, report_dfs = run_concurrently(
            store.spark,
            [partial(publish_views, store), partial(write_reports, store, run)],
        )
        results = {
            "table": {name: table.read() for name, table in store.tables.items()},
            "check": check_dfs,
            "view": {
                name: store.spark.table(store.qualified(name)) for name in VIEW_ALIASES
            },
            "report": report_dfs,
        }
        entries = [
            (kind, name, df)
            for kind, dfs in results.items()
            for name, df in dfs.items()
        ]
        counts = run_concurrently(store.spark, [df.count for _, _, df in entries])
    rows = [
        (kind, name, count)
        for (kind, name, _), count in zip(entries, counts, strict=True)
    ]
    return create_local_df(
        store.spark, rows, "kind string, name string, row_count long"
    )


def audit(store: Store, run_id: str | None = None) -> dict[str, DataFrame]:
    """Run the five data quality checks on the fact table, write the results to ``checks`` and read them back."""
    fact = store.fact.read()
    builders = {name: partial(check, fact) for name, check in CHECKS.items()}
    return (store.folder / "checks").publish_all(builders, run_id)


def publish_views(store: Store) -> None:
    """Create the six views in the store's database. They reflect later writes and persist across sessions.

    The views and the three tables are also registered as temp views under their unqualified names.
    """
    spark, queries = store.spark, views.build_view_queries(
        store.fact.name, store.summary.name, store.log.name
    )
    queries |= {VIEW_ALIASES[name]: query for name, query in queries.items()}

    def register_view(name: str) -> None:
        if name in queries:
            define_view(spark, store.qualified(name), queries[name])
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM {store.qualified(name)}"
        )

    run_concurrently(
        spark, [partial(register_view, name) for name in (*store.tables, *queries)]
    )


def write_reports(store: Store, run_id: str | None = None) -> dict[str, DataFrame]:
    """Write the four reports to ``reports`` and read them back."""
    fact = store.fact.read()
    summary = store.summary.read()
    log = store.log.read()
    builders = {
        "stage_distribution": partial(reports.stage_distribution, fact),
        "closest_to_failure": partial(reports.closest_to_failure, fact, summary),
        "anomaly_summary": partial(reports.anomaly_summary, log),
        "sensor_stats": partial(reports.sensor_stats, fact),
    }
    return (store.folder / "reports").publish_all(builders, run_id)
