"""Readers for raw deliveries: text files named ``train_<delivery>``, ``test_<delivery>`` and
``RUL_<delivery>``, with the extension ``.txt``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
)

from wearwatch.functions.frames import (
    conform_to_schema,
    create_local_df,
    require_columns,
)
from wearwatch.functions.series import Series
from wearwatch.runtime.files import glob
from wearwatch.runtime.scratch import materialize
from wearwatch.schema import RAW_FIELDS, SPLITS, STAGED_TEXT
from wearwatch.sources.dataset import CSV

_FILE_NAME_PATTERN = r"^([^_]+)_(.*)\.txt$"


def read_raw_files(
    spark: SparkSession, raw_dir: str, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Read a directory's train and test files as ``line_id``, ``delivery_id``, ``split`` and ``line_text``.

    ``delivery_id`` is parsed from the file name. Raises ``FileNotFoundError`` if a split has no files.
    """
    patterns = [f"{raw_dir}/{split}_*.txt" for split in splits]
    for pattern in patterns:
        if not glob(spark, pattern):
            raise FileNotFoundError(f"No raw file matches {pattern}")
    return _read_lines(spark, patterns)


def read_label_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read a directory's label files, if any, as ``line_id``, ``delivery_id`` and ``line_text``."""
    pattern = f"{raw_dir}/RUL_*.txt"
    if not glob(spark, pattern):
        return create_local_df(
            spark, [], "line_id long, delivery_id string, line_text string"
        )
    return _read_lines(spark, [pattern]).drop("split")


def read_staged_csv(spark: SparkSession, path: str, split: str) -> DataFrame:
    """Read one split's staged CSV as strings, matching the raw fields by header.

    If ``line_id`` is absent, rows are numbered in file order. Raises if the input or a required column is missing.
    """
    if not glob(spark, path):
        raise FileNotFoundError(f"No staged readings at {path}")
    df = spark.read.options(**CSV.options, enforceSchema=False).csv(path)
    require_columns(df, RAW_FIELDS, path)
    if "line_id" not in df.columns:
        df = _add_line_ids(df)
    return conform_to_schema(df.withColumn("split", lit(split)), STAGED_TEXT)


def _read_lines(spark: SparkSession, patterns: list[str]) -> DataFrame:
    # Split on line feeds only, so a stray carriage return is treated as whitespace within the line.
    lines_df = _add_line_ids(spark.read.text(patterns, lineSep="\n"))
    return lines_df.select(
        "line_id",
        regexp_extract("file_name", _FILE_NAME_PATTERN, 2).alias("delivery_id"),
        regexp_extract("file_name", _FILE_NAME_PATTERN, 1).alias("split"),
        col("value").alias("line_text"),
    )


def _add_line_ids(scan_df: DataFrame) -> DataFrame:
    """Add ``file_name`` and a consecutive ``line_id`` to a file scan, without forcing each file into one task.

    Each task numbers the rows within its file blocks, and cumulative row counts provide the block offsets.
    """
    block_keys = ["file_path", "file_block_start"]
    metadata_cols = [f"_metadata.{name}" for name in (*block_keys, "file_name")]
    df = materialize(
        scan_df.select(
            "*", *metadata_cols, monotonically_increasing_id().alias("_tick")
        )
    )
    block_counts_df = df.groupBy(*block_keys).agg(
        count("*").alias("_rows"), F.max("_tick").alias("_last_tick")
    )
    cumulative_df = (
        Series.of(block_counts_df, [], block_keys)
        .sums(running={"_last_line": col("_rows")})
        .rows
    )
    offsets_df = cumulative_df.selectExpr(
        *block_keys, "_last_line - _last_tick AS _shift"
    )
    numbered_df = df.join(materialize(offsets_df), block_keys).withColumn(
        "line_id", expr("_tick + _shift")
    )
    return numbered_df.drop(*block_keys, "_tick", "_shift")
