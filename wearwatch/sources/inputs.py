"""Read the Parquet tables in a data directory using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.runtime.files import glob
from wearwatch.runtime.sizing import repartition_if_needed
from wearwatch.schema import INPUT_TABLES
from wearwatch.sources.folder import Folder

_BATCH_BYTES_PER_CORE = 512 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet``, falling back to the store table of that name."""
    path = f"{data_dir}/{name}.parquet"
    store_table = Folder(spark, str(data_dir)).table(name, INPUT_TABLES[name])
    if not glob(spark, path) and store_table.parts():
        return store_table.read()
    return spark.read.schema(INPUT_TABLES[name]).parquet(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet export of new and corrected readings. Missing columns are read as null."""
    return spark.read.schema(INPUT_TABLES["fact_updates"]).parquet(path)


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning if needed so expensive per-row work uses all cores even for a single file."""
    return repartition_if_needed(
        read_table(spark, data_dir, name), INPUT_TABLES[name].names[0]
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream.

    A backlog is processed in micro-batches sized to the cluster, unless ``files_per_batch`` is set.
    """
    # The file source accepts directories and globs but not single files, so pass the name as a glob.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    if not glob(spark, pattern):
        raise FileNotFoundError(f"No table {name} in {data_dir}")
    reader = spark.readStream.schema(INPUT_TABLES[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(pattern)
