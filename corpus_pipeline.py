"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes a Spark session, the output of the previous stage, and the directory of the corpus tables.
All stages except the last preserve the input schema. See each operator for how it handles null or empty text,
null or duplicate IDs, and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.llm.corpus import (
    MIN_QUALITY_SCORE,
    SOURCE_WEIGHTS,
    read_corpus_table,
    read_documents_all_columns,
    read_training_labels,
    use_small_batches,
)
from wearwatch.llm.decontamination import drop_contaminated
from wearwatch.llm.mixing import assign_cyclic_weights, mix_documents
from wearwatch.llm.near_duplicates import drop_near_duplicates
from wearwatch.llm.quality_classifier import SubwordClassifier
from wearwatch.llm.secrets import redact_secrets
from wearwatch.runtime.scratch import scratch_folder, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and filter out low-scoring documents."""
    use_small_batches(spark)
    return SubwordClassifier.train(docs, read_training_labels(spark, sf_dir)).keep(
        docs, MIN_QUALITY_SCORE
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group, linked by Jaccard similarity >= 0.8 on five-word shingles."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    use_small_batches(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker and update ``n_chars`` for the modified texts."""
    use_small_batches(spark)
    return redact_secrets(docs, length_column="n_chars")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights. ``copy`` numbers each document's copies."""
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Extra columns, such as a URL or licence, are passed through.

    Each stage's output is written to shared scratch storage and read back. Its intermediate tables are cleaned up
    when the stage finishes.
    """
    docs = read_documents_all_columns(spark, sf_dir)
    for _, stage in STAGES:
        output_path = scratch_folder(spark)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
