"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from wearwatch.functions.frames import create_local_df
from wearwatch.operators.views import PROFILED_SENSORS
from wearwatch.runtime import sizing
from wearwatch.schema import INPUT_TABLES
from wearwatch.sources.dataset import VERSIONS_DIR

# Decimal places of rounded mean columns. Means of decimal values can fall exactly on a rounding tie.
ROUNDED_MEANS = {f"avg_{name}": 3 for name in (*PROFILED_SENSORS, "health_index")}


def large_input_session(spark: SparkSession) -> SparkSession:
    """Create a session that treats all inputs as large, lowers the hot-key threshold and disables broadcast joins."""
    session = spark.newSession()
    session.conf.set(sizing.SMALL_INPUT_BYTES.key, -1)
    session.conf.set(sizing.MIN_HOT_ROWS.key, 8)
    session.conf.set(sizing.BROADCAST_ROWS.key, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


def table(
    spark: SparkSession, schema: StructType, columns: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from values for the space-separated ``columns``. All other columns are null."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return create_local_df(
        spark,
        [[record.get(name) for name in schema.names] for record in records],
        schema,
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def load(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


class SimulatedInterrupt(Exception):
    """Raised to simulate a job interruption."""


@contextmanager
def stop_before_writing(*names: str) -> Iterator[list[str]]:
    """Interrupt any job before it writes to a table or dataset in ``names``, and yield the list of paths written."""
    original_save = DataFrameWriter.save
    written_paths = []

    def save_or_interrupt(
        writer: DataFrameWriter, path: str, *args: object, **kwargs: object
    ) -> None:
        table_path = path.rpartition("/")[0].replace(f"/{VERSIONS_DIR}", "")
        if table_path.endswith(tuple(f"/{name}" for name in names)):
            raise SimulatedInterrupt(table_path)
        original_save(writer, path, *args, **kwargs)
        written_paths.append(table_path)

    with mock.patch.object(DataFrameWriter, "save", save_or_interrupt):
        yield written_paths


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(
    actual: pa.Table,
    expected: pa.Table,
    decimal_places: Mapping[str, int] | None = None,
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point summation error.

    ``decimal_places`` gives the precision of rounded columns whose exact value can fall on a rounding tie, where
    summation order decides the result. These may be off by one in the last place in at most 5% of rows (rounded up).
    """
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: f.type == pa.float64())
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        mismatches = [(left, right) for left, right in pairs if not _equal(left, right)]
        if (
            decimal_places
            and name in decimal_places
            and len(mismatches) <= math.ceil(actual.num_rows / 20)
        ):
            unit = 10.0 ** -decimal_places[name]
            mismatches = [
                pair
                for pair in mismatches
                if None in pair or not _equal(abs(pair[0] - pair[1]), unit)
            ]
        assert (
            not mismatches
        ), f"{name} differs in {len(mismatches)} rows, such as {mismatches[:5]}"


def _equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
