"""Command-line interface for running the full pipeline, a routine store job or any query."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wearwatch.operators.parsing import match_labels_to_engines
from wearwatch.operators.star import Selection, StarModel
from wearwatch.plans import dashboard, sql_layer, staging, store_updates
from wearwatch.plans.end_to_end import run_all_stages
from wearwatch.plans.exploration import write_exploration_tables
from wearwatch.queries.index import all_queries
from wearwatch.runtime.files import glob
from wearwatch.runtime.session import build_session
from wearwatch.schema import SPLITS
from wearwatch.settings import DEFAULTS, FeatureSettings
from wearwatch.sources.dataset import FILE_FORMATS
from wearwatch.sources.folder import Folder
from wearwatch.sources.inputs import read_export
from wearwatch.sources.raw_files import (
    read_label_files,
    read_raw_files,
    read_staged_csv,
)
from wearwatch.sources.store import Store


def _open_store(spark: SparkSession, path: str) -> Store:
    """Open an existing store or exit, so that a mistyped path is not treated as an empty fleet."""
    if not glob(spark, f"{path}/fact_readings"):
        raise SystemExit(f"There is no store in {path}")
    return Store(Folder(spark, path))


def _build_settings(given: argparse.Namespace) -> FeatureSettings:
    return FeatureSettings(fence_factor=given.fence_factor, rul_cap=given.rul_cap)


def _build_selection(given: argparse.Namespace) -> Selection:
    fact_filters = {"health_stage": given.stages, "op_regime": given.regimes}
    summary_filters = {"engine_id": given.engines} if given.engines else {}
    return Selection(
        summary_filters,
        {name: values for name, values in fact_filters.items() if values},
    )


def _cmd_run(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Run every stage, from a folder of raw files to the maintenance priorities."""
    master_format = FILE_FORMATS[given.master_format]
    return run_all_stages(
        given.raw,
        Folder(spark, given.output),
        given.run_id,
        _build_settings(given),
        master_format,
    )


def _cmd_stage(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Stage a folder of raw train and test files as CSV."""
    return staging.stage_files(given.raw, Folder(spark, given.output), given.run_id)


def _cmd_validate(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Type and validate one split's staged CSV."""
    output = Folder(spark, given.output) / given.split
    valid_df = staging.validate_staged(
        read_staged_csv(spark, given.csv, given.split), output, given.run_id
    )
    return output.publish("readings", valid_df, given.run_id)


def _cmd_labels(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Tie the label files in a folder of raw files to their test engines."""
    return match_labels_to_engines(
        read_label_files(spark, given.raw), read_raw_files(spark, given.raw, ["test"])
    )


def _cmd_merge(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Merge a Parquet export of new and corrected readings into a store, and refresh their engines."""
    store = _open_store(spark, given.store)
    updates = read_export(spark, given.updates)
    store_updates.merge_updates(store, updates, given.run_id)
    return store_updates.refresh_engines(
        store, store.fact.read(), updates, given.run_id
    )


def _cmd_apply(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Merge an export into a store, refresh its engines, log anomalies, and give the maintenance queue."""
    store = _open_store(spark, given.store)
    sql_layer.publish_views(store)
    store_updates.apply_export(store, read_export(spark, given.updates), given.run_id)
    return spark.table(store.qualified("maintenance_queue"))


def _cmd_audit(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Check a store, log its anomalies and write its reports."""
    return sql_layer.run_sql_layer(_open_store(spark, given.store), given.run_id)


def _cmd_dashboard(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Rebuild the dashboard's datasets from a store, for the whole fleet or for each manager's scope."""
    store = _open_store(spark, given.store)
    output = Folder(spark, given.output)
    model = StarModel.of(store.fact.read(), store.summary.read())
    anomaly_log = store.log.read()
    return dashboard.publish_for_managers(
        model, anomaly_log, output, given.scopes, _build_selection(given), given.run_id
    )


def _cmd_explore(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Write the tables for a first look at a store, and give the statistics of its labels."""
    store = _open_store(spark, given.store)
    return write_exploration_tables(
        store.fact.read(), store.summary.read(), Folder(spark, given.output)
    )["label_stats"]


def _cmd_sql(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Run an SQL statement over a store's tables and views."""
    sql_layer.publish_views(_open_store(spark, given.store))
    return spark.sql(given.statement)


def _cmd_query(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Run a query, by name, over a data folder."""
    query = all_queries()[given.name]
    options = {
        "output": given.output,
        "run_id": given.run_id,
        "settings": _build_settings(given),
        "master_format": FILE_FORMATS[given.master_format],
    }
    query_params = inspect.signature(query).parameters
    result = query(
        spark,
        given.data,
        **{name: value for name, value in options.items() if name in query_params},
    )
    return (
        Folder(spark, given.output).publish("result", result, given.run_id)
        if given.output
        else result
    )


_CLEANING_OPTIONS = ("--fence-factor", "--rul-cap", "--master-format")
_COMMANDS = {
    "run": (_cmd_run, "raw", "output", "--run-id", *_CLEANING_OPTIONS),
    "stage": (_cmd_stage, "raw", "output", "--run-id"),
    "validate": (_cmd_validate, "csv", "split", "output", "--run-id"),
    "labels": (_cmd_labels, "raw"),
    "merge": (_cmd_merge, "store", "updates", "--run-id"),
    "apply": (_cmd_apply, "store", "updates", "--run-id"),
    "audit": (_cmd_audit, "store", "--run-id"),
    "dashboard": (
        _cmd_dashboard,
        "store",
        "output",
        "--run-id",
        "--scopes",
        "--stages",
        "--regimes",
        "--engines",
    ),
    "explore": (_cmd_explore, "store", "output"),
    "sql": (_cmd_sql, "store", "statement"),
    "query": (_cmd_query, "name", "data", "--output", "--run-id", *_CLEANING_OPTIONS),
}
_ARGUMENTS = {
    "split": {"choices": SPLITS},
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "one of those that 'list' gives",
    },
    "--run-id": {
        "help": "names the run, so that repeating it changes nothing; a stopped run resumes without one"
    },
    "--fence-factor": {
        "type": float,
        "default": DEFAULTS.fence_factor,
        "help": "interquartile ranges to clamp at",
    },
    "--rul-cap": {
        "type": int,
        "default": DEFAULTS.rul_cap,
        "help": "the most remaining life to label, in cycles",
    },
    "--master-format": {"choices": FILE_FORMATS, "default": "parquet"},
    "--scopes": {
        "nargs": "+",
        "default": [],
        "help": "primary regimes, each of which gets its own pages",
    },
    "--stages": {"nargs": "+", "help": "the health stages to select"},
    "--regimes": {"nargs": "+", "help": "the operating regimes to select"},
    "--engines": {"nargs": "+", "type": int, "help": "the engines to select"},
    "--output": {
        "help": "the folder for the result and for the tables that the query writes"
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wearwatch", description="Predictive maintenance for engine fleets."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")
    for name, (handler, *arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS.get(argument, {}))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    given = _build_parser().parse_args(argv)
    if given.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
    else:
        given.action(build_session(given.master), given).show(
            given.show, truncate=False
        )
