"""Tests that sketch estimates and samples stay within their stated error bounds."""

import math

import numpy as np
import pytest

from tests.support import load
from wearwatch.functions.bands import STAGES
from wearwatch.operators import estimates
from wearwatch.queries import dashboard, quality
from wearwatch.schema import INFORMATIVE_SENSORS, SENSORS
from wearwatch.sources.inputs import read_table

NULL_LABEL = "(null)"


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def assert_quartiles(row, values, rank_error):
    sorted_values, size = np.sort(values), len(values)
    assert row.value_count == size
    for quantile, estimate in zip((0.25, 0.5, 0.75), (row.q1, row.median_val, row.q3)):
        ranks = np.clip(
            [
                math.floor((quantile - rank_error) * size),
                math.ceil((quantile + rank_error) * size) + 1,
            ],
            1,
            size,
        )
        assert sorted_values[ranks[0] - 1] <= estimate <= sorted_values[ranks[1] - 1]


def test_fences_are_derived_from_quartiles_within_rank_error(spark, data_dir):
    readings = load(data_dir, "raw_train").query("cycle > 0").dropna(subset="engine_id")

    rows = quality.approx_sensor_fences(spark, data_dir).collect()

    assert sorted(row.sensor for row in rows) == list(SENSORS)
    for row in rows:
        finite_values = readings[row.sensor][np.isfinite]
        if finite_values.empty:
            assert row[1:] == (0, None, None, None, None, None)
        else:
            assert_quartiles(row, finite_values, 0.001)
            margin = 3 * (row.q3 - row.q1)
            assert (row.lower_fence, row.upper_fence) == (
                row.q1 - margin,
                row.q3 + margin,
            )


def test_error_bounds_and_exact_min_max_hold_at_high_cardinality(spark):
    values = np.arange(2_000_000)
    readings = spark.range(0, len(values), numPartitions=20).selectExpr(
        f"double(id * 7919 % {len(values)}) AS sensor_02",
        "'Early' AS health_stage",
        "'lo_lo' AS op_regime",
    )

    boxplot = estimates.estimate_sensor_boxplots(readings, ["sensor_02"]).first()

    assert_quartiles(
        estimates.estimate_sensor_fences(readings, ["sensor_02"]).first(), values, 0.001
    )
    assert_quartiles(boxplot, values, 0.01)
    assert (boxplot.min_val, boxplot.max_val) == (values[0], values[-1])


def test_boxplots_cover_every_group_with_non_null_values(spark, data_dir):
    fact = load(data_dir, "fact_readings").fillna(
        {"health_stage": NULL_LABEL, "op_regime": NULL_LABEL}
    )
    unpivoted = fact.melt(
        ["health_stage", "op_regime"], INFORMATIVE_SENSORS, "sensor"
    ).dropna()
    groups = dict(
        list(unpivoted.groupby(["sensor", "health_stage", "op_regime"]).value)
    )

    rows = dashboard.approx_sensor_boxplot(spark, data_dir).fillna(NULL_LABEL).collect()

    assert sorted(row[:3] for row in rows) == sorted(groups)
    for row in rows:
        assert (row.min_val, row.max_val) == (
            groups[row[:3]].min(),
            groups[row[:3]].max(),
        )
        assert_quartiles(row, groups[row[:3]], 0.01)


def test_approx_engine_counts_are_within_tolerance_for_grouping_sets_and_unions(
    spark, data_dir, folder
):
    fact = load(data_dir, "fact_readings").fillna(
        {"health_stage": NULL_LABEL, "op_regime": NULL_LABEL}
    )
    groups = {("fleet", NULL_LABEL, NULL_LABEL): fact}
    groups |= {
        ("stage", stage, NULL_LABEL): rows
        for stage, rows in fact.groupby("health_stage")
    }
    groups |= {
        ("regime", NULL_LABEL, regime): rows
        for regime, rows in fact.groupby("op_regime")
    }
    groups |= {
        ("stage_regime", *group_key): rows
        for group_key, rows in fact.groupby(["health_stage", "op_regime"])
    }

    rows = (
        dashboard.approx_engine_counts(spark, data_dir, folder.path)
        .fillna(NULL_LABEL)
        .collect()
    )
    late_stage_sketches = (
        folder.dataset("engine_sketches")
        .read()
        .where("health_stage IN ('Critical', 'Severe')")
    )

    assert sorted(row[:3] for row in rows) == sorted(groups)
    checks = [(row, groups[row[:3]]) for row in rows]
    checks.append(
        (
            estimates.estimate_distinct_engines(late_stage_sketches).first(),
            fact[fact.health_stage.isin(["Critical", "Severe"])],
        )
    )
    for row, readings in checks:
        assert row.readings == len(readings)
        assert row.engine_estimate == pytest.approx(
            readings.engine_id.nunique(), rel=0.05, abs=2
        )


def test_stratified_sample_is_uniform_and_independent_of_row_order(spark, data_dir):
    fact = load(data_dir, "fact_readings").dropna(subset="rul_capped")
    stages = fact[fact.health_stage.isin(STAGES)].groupby("health_stage")

    sample = dashboard.sample_scatter_points(spark, data_dir).toPandas()
    repartitioned_sample = estimates.sample_per_stage(
        read_table(spark, data_dir, "fact_readings").repartition(7)
    ).toPandas()

    assert sample.reading_id.is_unique and set(sample.reading_id) == set(
        repartitioned_sample.reading_id
    )
    assert set(sample.health_stage) == set(stages.groups)
    for stage, eligible in stages:
        sampled = sample[sample.health_stage == stage]
        assert len(sampled) == min(500, len(eligible)) and set(sampled.weight) == {
            len(eligible) / len(sampled)
        }
        assert len(sampled.drop(columns="weight").merge(eligible)) == len(sampled)
        for column in ("reading_id", "rul_capped"):
            assert abs(
                sampled[column].mean() - eligible[column].mean()
            ) <= 0.25 * eligible[column].std(ddof=0)
