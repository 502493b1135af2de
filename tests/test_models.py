"""Tests that compare the models with brute-force NumPy implementations and held-out labels."""

import re
from unittest import mock

import numpy as np
import pandas as pd
import pytest

from tests.support import load, get_executed_plan, table
from wearwatch.functions import neighbours
from wearwatch.functions.frames import create_local_df
from wearwatch.functions.neighbours import find_candidate_pairs, find_nearest_neighbours
from wearwatch.models import components, novelty, wear_curves
from wearwatch.operators import profiling
from wearwatch.schema import FACT_READINGS, INFORMATIVE_SENSORS
from wearwatch.sources.inputs import read_table

SENSORS = list(INFORMATIVE_SENSORS)


@pytest.fixture(params=["sample", "odd_as_if_large"])
def fleet(request, spark, large_spark, sample_dir, odd_dir):
    """Return the (SparkSession, data directory) pair that query functions take as arguments."""
    return (spark, sample_dir) if request.param == "sample" else (large_spark, odd_dir)


def load_complete_readings(data_dir):
    return load(data_dir, "fact_readings").dropna(subset=[*SENSORS, "rul_capped"])


def fit_least_squares(readings):
    means = readings[SENSORS].mean()
    weights = np.linalg.lstsq(
        readings[SENSORS] - means, readings.rul_capped - readings.rul_capped.mean()
    )[0]
    return readings.rul_capped.mean() - means @ weights, weights


def make_sensor_table(spark, values, stage="Healthy"):
    rows = [
        (1, cycle, stage, float(cycle), *row)
        for cycle, row in enumerate(values.tolist())
    ]
    return table(
        spark,
        FACT_READINGS,
        f"engine_id cycle health_stage rul_capped {' '.join(SENSORS)}",
        rows,
    )


def test_principal_component_excludes_constant_sensors_and_is_scale_and_shift_invariant(
    spark,
):
    values = np.random.default_rng(0).integers(0, 50, (40, 14)).astype(float)
    values[:, 0] = 0.1
    original = components.principal_component(
        make_sensor_table(spark, values)
    ).toPandas()
    rescaled = components.principal_component(
        make_sensor_table(spark, values * 4 + 1e9)
    ).toPandas()

    assert list(original.sensor) == SENSORS[1:]
    np.testing.assert_allclose(rescaled.loading, original.loading, atol=1e-6)


def test_correlations_handle_large_offsets_multiple_batches_and_pairwise_zero_variance(
    large_spark,
):
    large_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 9)
    values = pd.DataFrame(
        np.random.default_rng(2).integers(0, 9, (300, 14)), columns=SENSORS, dtype=float
    )
    values.loc[:199, "sensor_02"], values.loc[200:, "sensor_03"] = np.nan, 3.0
    fact = make_sensor_table(large_spark, values.to_numpy() + 1e9).replace(
        float("nan"), None
    )

    actual = profiling.compute_sensor_correlations(fact).toPandas()

    expected = values.corr()
    assert np.isnan(expected.sensor_02.sensor_03)
    np.testing.assert_allclose(
        actual.pearson_r, expected.to_numpy()[np.triu_indices(14, 1)], atol=1e-7
    )


@pytest.mark.parametrize("flaw", ["too_few", "constant", "collinear"])
def test_novelty_is_null_without_a_usable_baseline(spark, flaw):
    values = np.random.default_rng(0).normal(
        500, 1, (14 if flaw == "too_few" else 60, 14)
    )
    if flaw != "too_few":
        values[:, 3] = 0.1 if flaw == "constant" else 2 * values[:, 1] - values[:, 2]
    fact = make_sensor_table(spark, values)

    scored = novelty.score_novelty(fact, novelty.fit_baseline(fact))

    assert scored.select("novelty", "is_novel").collect() == [(None, None)] * len(
        values
    )


def assert_best_fit_curves(fact, curves):
    eligible = (
        fact[fact.health_index.between(0, 1)]
        .groupby("engine_id")
        .filter(lambda group: len(group) >= 30)
    )
    assert sorted(curves.engine_id) == sorted(set(eligible.engine_id))
    for curve in curves.itertuples():
        readings = eligible[eligible.engine_id == curve.engine_id]
        scaled_cycles = (
            (readings.cycle - readings.cycle.max()) / np.ptp(readings.cycle)
        ).values
        health = readings.health_index.values
        basis = np.exp(np.outer(np.geomspace(0.5, 20, 2000), scaled_cycles))
        basis -= basis.mean(axis=1, keepdims=True)
        gains = basis @ health / (basis**2).sum(axis=1)
        min_rmse = (gains[:, None] * basis - health).std(axis=1).min()
        residuals = (
            curve.base + curve.gain * np.exp(curve.steepness * scaled_cycles) - health
        )
        assert curve.readings == len(readings) and 0.5 <= curve.steepness <= 20
        assert curve.rmse == pytest.approx(np.mean(residuals**2) ** 0.5, abs=1e-12)
        assert curve.rmse <= 1.001 * min_rmse + 1e-9


def test_wear_curves_fit_exact_constant_and_decreasing_series(spark):
    curve_params = {
        1: (0.1, 0.8, 3.7),
        2: (0.4, 0.0, 1.0),
        3: (0.9, -0.5, 17.0),
        4: (0.0, 1.0, 0.5),
        5: (0.1, 0.8, 60.0),
    }
    rows = [
        (engine_id, cycle, base + gain * float(np.exp(steepness * (cycle - 40) / 39)))
        for engine_id, (base, gain, steepness) in curve_params.items()
        for cycle in range(1, 41)
    ]
    fact = table(spark, FACT_READINGS, "engine_id cycle health_index", rows)

    curves = wear_curves.fit_wear_curves(fact).toPandas()

    assert_best_fit_curves(fact.toPandas(), curves)
    assert curves[curves.engine_id < 5].rmse.max() < 1e-9


def assert_nearest(matches, true_distances):
    expected = np.sort(true_distances)[:5]
    assert list(matches.match_rank) == list(range(1, len(expected) + 1))
    np.testing.assert_allclose(matches.distance, expected, rtol=1e-12)


@pytest.mark.parametrize("size", [0, 3, 3000])
def test_nearest_neighbours_handle_duplicates_distant_probes_and_few_candidates(
    spark, size
):
    rng = np.random.default_rng(1)
    candidate_points = np.where(
        rng.random((size, 1)) < 1 / 3, 0.5, rng.normal(0.5, 0.01, (size, 3))
    )
    probe_points = np.array(
        [[0.5, 0.5, 0.5], [0.51, 0.5, 0.48], [0.6, 0.3, 0.5], [-7.0, 2.0, 0.0]]
    )
    point_schema = "x double, y double, z double"
    probes = create_local_df(
        spark,
        [(i, *point) for i, point in enumerate(probe_points.tolist())],
        f"probe long, {point_schema}",
    )
    candidates = create_local_df(
        spark,
        [(i, *point) for i, point in enumerate(candidate_points.tolist())],
        f"id long, {point_schema}",
    )

    matches = (
        find_nearest_neighbours(probes, candidates, 5)
        .toPandas()
        .sort_values("match_rank")
    )

    for probe_id, point in enumerate(probe_points):
        assert_nearest(
            matches[matches.probe == probe_id],
            np.linalg.norm(candidate_points - point, axis=1),
        )


def test_nearest_neighbours_are_exact_in_dense_cluster_with_bounded_pairs_per_probe(
    large_spark,
):
    rng = np.random.default_rng(2)
    candidate_points = np.vstack(
        [0.5 + rng.random((20_000, 3)) / 500, [[-40.0, 0.0, 900.0]]]
    )
    probe_points = np.vstack([0.5 + rng.random((30, 3)) / 500, rng.random((10, 3))])
    probes, candidates = (
        large_spark.createDataFrame(
            pd.DataFrame(values, columns=list("xyz")).reset_index(names=id_column)
        )
        for id_column, values in (("probe", probe_points), ("id", candidate_points))
    )

    with mock.patch.object(
        neighbours, "materialize", wraps=neighbours.materialize
    ) as materialize_spy:
        pairs = find_candidate_pairs(probes, candidates, 5).toPandas()

    assert not re.search(
        "Cartesian|NestedLoop",
        "".join(
            get_executed_plan(call.args[0]) for call in materialize_spy.call_args_list
        ),
    )
    assert pairs.groupby("probe").size().max() < 1000
    for probe_id, point in enumerate(probe_points):
        expected = np.sort(np.linalg.norm(candidate_points - point, axis=1))[:5]
        np.testing.assert_allclose(
            pairs.distance[pairs.probe == probe_id].nsmallest(5), expected, rtol=1e-12
        )
