"""Small helpers for building and aligning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as fitted statistics, without needing a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, matching names case-insensitively. Missing columns become null."""
    quoted_cols = {name.lower(): f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted_cols.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
    )


def require_columns(df: DataFrame, required_cols: Iterable[str], source: str) -> None:
    """Raise ``ValueError`` if ``df`` is missing a required column, ignoring the case of its column names."""
    existing_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"{source} lacks the columns {', '.join(missing_cols)}")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the join key columns from ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    name_col: str,
    statistics: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row of ``statistics`` per group and column. Each is an SQL aggregate with ``{0}`` for the column.

    All columns are aggregated in wide format and only the result is unpivoted, so the input is scanned
    once and never exploded.
    """
    agg_exprs = [
        f"{sql.format(column)} AS {column}_{name}"
        for column in columns
        for name, sql in statistics.items()
    ]
    stack_args = ", ".join(
        f"'{column}', " + ", ".join(f"{column}_{name}" for name in statistics)
        for column in columns
    )
    wide_df = df.groupBy(*by).agg(*map(expr, agg_exprs))
    return wide_df.selectExpr(
        *by,
        f"stack({len(columns)}, {stack_args}) AS ({name_col}, {', '.join(statistics)})",
    )
