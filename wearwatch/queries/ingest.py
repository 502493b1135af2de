"""Ingestion queries for raw readings and RUL labels."""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.operators import parsing
from wearwatch.plans import staging
from wearwatch.plans.end_to_end import run_all_stages
from wearwatch.schema import STAGED_TEXT
from wearwatch.settings import DEFAULTS, FeatureSettings
from wearwatch.sources.dataset import PARQUET, FileFormat
from wearwatch.sources.folder import Folder
from wearwatch.sources.inputs import read_repartitioned, read_table


def stage_raw_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw lines into fields and stage each dataset split as CSV, preserving the original text."""
    return staging.stage_lines(
        read_repartitioned(spark, data_dir, "raw_lines"), Folder.of(spark, output)
    )


def validate_staged_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cast the raw fields, then quarantine and count rows with an invalid engine ID or cycle."""
    staged_df = parsing.split_fields(
        read_repartitioned(spark, data_dir, "raw_lines")
    ).filter(parsing.IS_WELL_FORMED)
    return staging.validate_staged(
        staged_df.select(*STAGED_TEXT.names), Folder.of(spark, output)
    )


def read_rul_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match labels to test engines by position, since the label files have no join key."""
    label_lines_df, raw_lines_df = (
        read_table(spark, data_dir, name) for name in ("label_lines", "raw_lines")
    )
    return parsing.match_labels_to_engines(label_lines_df, raw_lines_df)


def raw_files_to_maintenance_queue(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: str | None = None,
    settings: FeatureSettings = DEFAULTS,
    master_format: FileFormat = PARQUET,
) -> DataFrame:
    """Run the full pipeline on the raw training lines and return each engine's maintenance priority."""
    raw_lines_df = read_repartitioned(spark, data_dir, "raw_lines")
    return run_all_stages(
        raw_lines_df, Folder.of(spark, output), run_id, settings, master_format
    )
