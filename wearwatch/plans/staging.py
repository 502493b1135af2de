"""Parse, stage and validate raw readings, with audit reports that account for every input line."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, from_json, struct, to_json, when

from wearwatch.functions.frames import create_local_df
from wearwatch.operators.cleaning import HAS_VALID_KEYS, invalid_key_reason
from wearwatch.operators.parsing import (
    IS_BLANK,
    HAS_TOO_MANY_FIELDS,
    IS_WELL_FORMED,
    coerce_types,
    key_sql,
    split_fields,
)
from wearwatch.runtime.files import exists
from wearwatch.runtime.scratch import scratch_folder, scratch_scope
from wearwatch.schema import KEYS, RAW_FIELDS, SPLITS, STAGED_TEXT
from wearwatch.sources.dataset import CSV, VERSIONS_DIR, Dataset, resolve_write_id
from wearwatch.sources.folder import Folder
from wearwatch.sources.raw_files import read_raw_files

_AUDIT_DATASETS = ("overlong_lines", "staging_report")


def stage_files(
    raw_folder: str, output: Folder, run_id: str | None = None
) -> DataFrame:
    """Stage a folder of raw train and test files."""
    return stage_lines(read_raw_files(output.spark, raw_folder), output, run_id)


def stage_lines(
    lines: DataFrame, output: Folder, run_id: str | None = None
) -> DataFrame:
    """Overwrite the ``train`` and ``test`` CSV datasets with the parsed lines, and read back their union.

    Blank lines are skipped. Lines with too many fields are written to ``overlong_lines``. For each split,
    ``staging_report`` counts the staged, rejected and skipped lines, the columns and the distinct engines.
    """
    run_id, datasets = resolve_write_id(run_id), {
        split: output.dataset(split, STAGED_TEXT, CSV) for split in SPLITS
    }
    if not all(output.dataset(name).holds(run_id) for name in _AUDIT_DATASETS):
        with scratch_scope():
            unstaged_df = _write_splits(
                lines,
                datasets,
                scratch_folder(output.spark, (output / VERSIONS_DIR).path),
                run_id,
            )
            builders = [
                partial(unstaged_df.where, HAS_TOO_MANY_FIELDS),
                partial(_build_staging_report, datasets, unstaged_df),
            ]
            output.publish_all(
                dict(zip(_AUDIT_DATASETS, builders, strict=True)), run_id
            )
    return reduce(DataFrame.union, [dataset.read() for dataset in datasets.values()])


def _build_staging_report(
    datasets: dict[str, Dataset], set_aside: DataFrame
) -> DataFrame:
    """Compute per-split counts from the written datasets and the unstaged lines in ``set_aside``.

    The split and any numeric engine ID are unquoted leading fields, so the rest of each CSV row is not parsed.
    """
    text_df = set_aside.sparkSession.read.text(
        [dataset.path for dataset in datasets.values()], pathGlobFilter="part-*"
    )
    fields_df = text_df.filter("NOT startswith(value, 'line_id')").selectExpr(
        "split(value, ',', 4) AS fields"
    )
    engines = fields_df.selectExpr(
        "fields[1] AS split", f"{key_sql('fields[2]')} AS engine_id"
    )
    lines = engines.unionByName(
        set_aside.select("split", "field_count"), allowMissingColumns=True
    )
    return lines.groupBy("split").agg(
        expr("count_if(field_count IS NULL) AS staged_rows"),
        expr(f"count_if({HAS_TOO_MANY_FIELDS}) AS rejected_lines"),
        expr(f"count_if({IS_BLANK}) AS skipped_lines"),
        expr(f"{len(RAW_FIELDS)} AS column_count"),
        expr("count(DISTINCT engine_id) AS engine_count"),
    )


def _write_splits(
    lines: DataFrame, datasets: dict[str, Dataset], temp_dir: str, run_id: str
) -> DataFrame:
    """Parse and write all lines in one pass, partitioned by split, then commit each split's partition as its dataset.

    Return the unstaged lines, which are written to a separate partition, serialized in full as JSON in ``engine_id``.
    """
    spark = lines.sparkSession
    parsed_df = split_fields(lines)
    line_struct = struct(*lines.columns, "field_count")
    is_staged = expr(IS_WELL_FORMED) & col("split").isin(*datasets)
    routed_df = parsed_df.withColumns(
        {
            "engine_id": when(is_staged, col("engine_id")).otherwise(
                to_json(line_struct)
            ),
            "folder": when(is_staged, col("split")).otherwise("set_aside"),
        }
    )
    routed_df.select(*STAGED_TEXT.names, "folder").write.save(
        temp_dir, CSV.name, partitionBy="folder", **CSV.options
    )

    empty_df = create_local_df(spark, [], STAGED_TEXT)
    for split, dataset in datasets.items():
        if exists(spark, f"{temp_dir}/folder={split}"):
            dataset.adopt(f"{temp_dir}/folder={split}", run_id)
        else:
            dataset.replace(empty_df, run_id)
    unstaged_dir = f"{temp_dir}/folder=set_aside"
    unstaged_df = (
        spark.read.csv(unstaged_dir, STAGED_TEXT, **CSV.options)
        if exists(spark, unstaged_dir)
        else empty_df
    )
    decoded_line = from_json(
        "engine_id", parsed_df.select(line_struct).schema[0].dataType
    )
    return unstaged_df.select(decoded_line.alias("line")).select("line.*")


def validate_staged(
    staged_df: DataFrame, output: Folder, run_id: str | None = None
) -> DataFrame:
    """Cast staged readings to their target types and return those with a valid engine ID and cycle.

    Rejected rows are written unchanged to ``invalid_rows`` with a reason, and counted in ``validation_report``.
    """
    invalid_df = staged_df.withColumn(
        "reason", invalid_key_reason(*map(key_sql, KEYS))
    ).filter("reason IS NOT NULL")
    rejected_df = output.publish("invalid_rows", invalid_df, run_id)
    report_df = rejected_df.groupBy("split", "reason").agg(
        count("*").alias("dropped_rows")
    )
    output.dataset("validation_report").replace(report_df, run_id)
    return coerce_types(staged_df).filter(HAS_VALID_KEYS)
