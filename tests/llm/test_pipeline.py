"""Test that each pipeline stage handles the cases injected for it and leaves clean documents unchanged."""

import shutil
from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.support import load, collect_tuples
from wearwatch.llm.corpus import (
    BATCH_BYTES_SETTING,
    read_corpus_table,
    use_small_batches,
)
from wearwatch.runtime.scratch import materialize


@pytest.fixture(scope="module")
def stages(spark, sample_dir):
    """The sample documents followed by the output of each stage, as pandas DataFrames."""
    results = [read_corpus_table(spark, sample_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], sample_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    return [result.toPandas().set_index("doc_id").sort_index() for result in results]


def test_classifier_drops_low_quality_and_keeps_clean_documents(stages, sample_dir):
    labels = load(sample_dir, "labels")

    retention_rate = labels.doc_id.isin(stages[1].index).groupby(labels.quality).mean()

    assert retention_rate[0] < 0.1 and retention_rate[1] > 0.98


def test_deduplication_keeps_one_document_per_group(stages):
    roots = brute_force.near_duplicate_components(stages[1].text.to_dict(), 80)

    pd.testing.assert_frame_equal(stages[2], stages[1].loc[sorted(set(roots.values()))])
    assert len(stages[2]) < len(stages[1])


def test_drops_exactly_the_contaminated_documents(stages, sample_dir):
    contamination = brute_force.compute_contamination(
        stages[2].text, load(sample_dir, "benchmark")[["item_id", "text"]].values
    )

    pd.testing.assert_frame_equal(
        stages[3], stages[2][[n_hit == 0 for _, n_hit, _ in contamination]]
    )
    assert len(stages[3]) < len(stages[2])


def test_secrets_are_redacted_and_other_texts_unchanged(stages):
    has_secret = stages[3].text.map(brute_force.known_secrets).map(bool)

    assert has_secret.any() and not any(map(brute_force.known_secrets, stages[4].text))
    pd.testing.assert_frame_equal(stages[4][~has_secret], stages[3][~has_secret])
    assert list(stages[4].n_chars) == list(stages[4].text.str.len())


def test_mix_reaches_source_targets(stages):
    input_sizes, mixed_sizes = (
        df.text.map(brute_force.words).map(len).groupby(df.source) for df in stages[4:]
    )
    weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(input_sizes.groups))
    }
    targets = pd.Series(
        brute_force.compute_mix_targets(input_sizes.sum().to_dict(), weights)
    ).sort_index()

    assert ((mixed_sizes.sum() - targets).abs() <= input_sizes.max() / 2).all()


def test_end_to_end_run_matches_staged_output_and_preserves_extra_columns(
    spark, stages, sample_dir, tmp_path
):
    for name in ("labels", "benchmark"):
        shutil.copy(f"{sample_dir}/{name}.parquet", tmp_path)
    input_df = read_corpus_table(spark, sample_dir, "documents").selectExpr(
        "*", "-doc_id AS key"
    )
    input_df.write.parquet(str(tmp_path / "documents.parquet"))

    result = corpus_pipeline.run(spark, str(tmp_path))

    expected = Counter(stages[5][["copy", "text"]].itertuples(name=None))
    assert (
        Counter(collect_tuples(result.where("key = -doc_id"), "doc_id", "copy", "text"))
        == expected
    )
    assert (
        result.columns == [*input_df.columns, "copy"]
        and result.count() == expected.total()
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, sample_dir, odd_documents, no_documents, stage
):
    result = stage(spark, odd_documents, sample_dir)

    assert sorted(result.columns) == sorted(odd_documents.columns) and result.collect()
    assert stage(spark, no_documents, sample_dir).collect() == []


def test_batch_size_is_reduced_unless_explicitly_configured(spark):
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(BATCH_BYTES_SETTING, "32m")

    for session in (default_session, tuned_session):
        use_small_batches(session)

    assert [
        session.conf.get(BATCH_BYTES_SETTING)
        for session in (default_session, tuned_session)
    ] == ["4m", "32m"]
