"""Tests for quality rule thresholds and text counts, using a pure Python reference for the counts."""

import random
import re

from tests.llm import brute_force
from tests.llm.samples import make_documents, prose
from tests.support import load, get_executed_plan, collect_tuples
from wearwatch.llm import queries
from wearwatch.llm.quality_rules import Rule, apply_rules


def assert_counts(row, text):
    expected = brute_force.compute_text_counts(text)
    assert {name: row[name] for name in expected} == expected


def test_sample_counts_match_reference_and_clean_documents_pass(
    spark, sample_dir, sample_texts
):
    results = queries.rule_verdicts(spark, sample_dir).toPandas()

    for row in results.to_dict("records"):
        assert_counts(row, sample_texts[row["doc_id"]])
    assert list(results.base_failed) == list(
        (results.n_words < 50) | (2 * results.n_repeat_words > results.n_words)
    )
    assert (
        len(results) == len(sample_texts)
        and not results.kept[results.base_failed].any()
    )
    pass_rate = (
        results[~results.base_failed]
        .merge(load(sample_dir, "labels"))
        .groupby("quality")
        .kept.mean()
    )
    assert pass_rate[0] < 0.05 and pass_rate[1] > 0.99


def test_counts_match_reference_for_edge_case_and_random_texts(spark, odd_documents):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aab  \n\t#é", k=rng.randrange(60))) for _ in range(300)
    ]
    df = odd_documents.unionByName(
        make_documents(spark, enumerate(texts)), allowMissingColumns=True
    )

    results = apply_rules(df).collect()

    assert len(results) == df.count()
    for row in results:
        assert_counts(row, row.text)
        assert row.kept == (row.failed_rules == [])


def test_failed_rules_are_reported_and_thresholds_are_inclusive(spark):
    base_text = " ".join(f"the w{i}" for i in range(25))
    cases = {
        base_text: [],
        base_text.removeprefix("the "): ["too_short"],
        f"{base_text}#####": [],
        f"{base_text}######": ["symbols"],
        f"{base_text} {prose(1, 25)} {prose(1, 25)}": [],
        f"{base_text} {prose(1, 26)} {prose(1, 26)}": ["repeated_phrases"],
        base_text.replace("the", "zzz"): ["few_stop_words"],
        base_text.replace(" ", "\n"): ["short_lines"],
        None: ["too_short"],
    }

    result_df = apply_rules(make_documents(spark, enumerate(cases)))

    assert dict(collect_tuples(result_df, "text", "failed_rules")) == cases


def test_handles_custom_rules_and_empty_input(spark, no_documents):
    df = make_documents(spark, [(1, "a b"), (2, "a b c")])

    assert collect_tuples(
        apply_rules(df, [Rule("long", "n_words", high=2)]), "kept"
    ) == [(True,), (False,)]
    assert collect_tuples(apply_rules(df, []), "kept") == [(True,), (True,)]
    assert apply_rules(no_documents).collect() == []


def test_filter_evaluates_rules_once_without_shuffle_or_python_udf(spark, sample_dir):
    plan = get_executed_plan(queries.rule_verdicts(spark, sample_dir).where("kept"))

    assert plan.count("sort_array") == 1 and not re.search(
        "Python|Arrow|ENSURE_REQUIREMENTS", plan
    )
