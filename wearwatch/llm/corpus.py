"""Table schemas, readers and defaults shared by the corpus queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from wearwatch.runtime.sizing import repartition_if_needed

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

# Weights assigned to sources round-robin, and the minimum score for a text to count as high quality.
SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY_SCORE = 0.3

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MiB unless the session already sets a size. This does not affect results.

    Batches are processed in smaller slices anyway, and executors retain the off-heap memory used by large batches.
    """
    spark.conf.set(BATCH_BYTES_SETTING, spark.conf.get(BATCH_BYTES_SETTING, "4m"))


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, repartitioning across all cores if it is a single large file."""
    df = spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
    return repartition_if_needed(df, df.columns[0])


def read_documents_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with every column in its files, for jobs that pass extra columns through."""
    return repartition_if_needed(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, mod ``num_folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def has_held_out_label() -> Column:
    """Return whether a document is in the 20% split whose labels are held out for evaluation."""
    return in_fold(0, 5)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``doc_id`` and the quality ``label`` of the labelled documents that are not held out."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~has_held_out_label())
    return labels.select("doc_id", col("quality").alias("label"))
