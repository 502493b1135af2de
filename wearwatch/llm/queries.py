"""Queries that run each corpus operator on the full tables in a directory, returning one row per document or page."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from wearwatch.llm import corpus
from wearwatch.llm.corpus import read_corpus_table
from wearwatch.llm.decontamination import find_contamination
from wearwatch.llm.language_model import score_with_language_model
from wearwatch.llm.minhash import MinHashSettings
from wearwatch.llm.mixing import assign_cyclic_weights, plan_mix
from wearwatch.llm.near_duplicates import find_near_duplicates
from wearwatch.llm.quality_classifier import SubwordClassifier
from wearwatch.llm.quality_rules import BASE_RULES, apply_rules
from wearwatch.llm.secrets import SECRET_PATTERNS, find_secrets
from wearwatch.llm.token_counts import count_tokens
from wearwatch.llm.warc import WarcArchive
from wearwatch.runtime.scratch import new_temp_path

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the size of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(documents, assign_cyclic_weights(documents, corpus.SOURCE_WEIGHTS))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and the quality rules it fails."""
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rule_results = apply_rules(read_corpus_table(spark, data_dir, "documents"))
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return rule_results.select("doc_id", *count_cols, base_failed, "kept", failed_rules)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a recurrent language model trained on six of seven folds."""
    return score_with_language_model(
        read_corpus_table(spark, data_dir, "documents"), corpus.in_fold(2, 7)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 85% over five-word shingles."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), MinHashSettings(percent=85)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark item's 10-grams, and hash the matching item IDs."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def token_totals(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return count_tokens(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets in each document: known credential patterns and random-looking strings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    known_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive at ``output`` (a shared temporary path by default) and read them back."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return WarcArchive.write(pages, output or new_temp_path(spark, "archive")).audit()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained on 80% of the quality labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    classifier = SubwordClassifier.train(
        documents, corpus.read_training_labels(spark, data_dir)
    )
    return classifier.score(documents).select(
        "doc_id",
        corpus.has_held_out_label().alias("held_out"),
        "score",
        (col("score") >= corpus.MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )
