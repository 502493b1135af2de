"""Sliced series must match a single pass over each full series, and must distribute hot keys across slices."""

import random
from fractions import Fraction
from itertools import accumulate, groupby
from statistics import stdev

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tests.support import get_executed_plan, collect_tuples
from wearwatch.functions.frames import create_local_df
from wearwatch.functions.series import (
    Series,
    nulls_last,
    add_row_numbers,
    with_cycle_lags,
)
from wearwatch.functions.skew import find_hot_keys, join_engines, top_per_group


@pytest.fixture
def rows():
    """Two hot-key series (one with a null key) plus small series. One hot series has 300 extra rows at one step."""
    rng = random.Random(3)
    key_steps = [("rig", step) for step in [*range(400), *[150] * 300]] + [
        (None, step) for step in range(500)
    ]
    key_steps += [
        (f"é{length}", step) for length in range(20) for step in range(length)
    ]
    records = [
        (
            key,
            step,
            tie,
            (
                None
                if step < 130 and key == "rig" or rng.random() < 0.3
                else rng.gauss(1e6, 1)
            ),
        )
        for tie, (key, step) in enumerate(key_steps)
    ]
    return sorted(records, key=lambda row: (str(row[0]), row[1], row[2]))


@pytest.fixture
def series(large_spark, rows):
    shuffled = random.Random(4).sample(rows, len(rows))
    df = create_local_df(
        large_spark, shuffled, "key string, step long, tie long, value double"
    )
    return Series.of(df, ["key"], ["step", "tie"])


def apply_per_series(rows, func):
    """Apply ``func`` to each series' ordered values and return the results keyed by ``tie``."""
    groups = [list(group) for _, group in groupby(rows, key=lambda row: row[0])]
    return {
        row[2]: result
        for group in groups
        for row, result in zip(group, func([row[3] for row in group]))
    }


def test_hot_keys_are_split_into_small_slices(series):
    assert set(series.hot.values) == {("rig",), (None,)}
    assert (
        series.frame.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < 50
    )


@pytest.mark.parametrize("reach", [1, 60])
def test_lag_crosses_slice_boundaries(series, rows, reach):
    lagged_df = series.look_back(
        reach, lambda window: {"earlier": F.lag("value", reach).over(window)}
    ).rows

    assert lagged_df.count() == len(rows)
    assert dict(collect_tuples(lagged_df, "tie", "earlier")) == apply_per_series(
        rows, lambda values: [None] * reach + values
    )


def test_sums_and_row_numbers_span_slices(series, rows):
    non_null_flag = expr("int(value IS NOT NULL)")
    summed_df = (
        series.sums(running={"so_far": non_null_flag}, whole={"in_all": non_null_flag})
        .numbered("place")
        .rows
    )

    def compute_expected(values):
        running_counts = list(accumulate(value is not None for value in values))
        return [
            (count, running_counts[-1], row_number)
            for row_number, count in enumerate(running_counts, start=1)
        ]

    actual = {
        tie: tuple(sums)
        for tie, *sums in collect_tuples(summed_df, "tie", "so_far", "in_all", "place")
    }
    assert actual == apply_per_series(rows, compute_expected)


def test_forward_and_backward_fill_span_all_null_slices(series, rows):
    def compute_expected(values):
        return [
            None if np.isnan(value) else value
            for value in pd.Series(values, dtype=float).ffill().bfill()
        ]

    assert dict(
        collect_tuples(series.filled(["value"]).rows, "tie", "value")
    ) == apply_per_series(rows, compute_expected)


def test_rolling_statistics_span_slices_and_batches(large_spark, series, rows):
    large_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)

    def compute_expected(values):
        windows = [
            pd.Series(values[max(end - 19, 0) : end + 1], dtype=float)
            for end in range(len(values))
        ]
        return [(window.mean(), np.nan_to_num(window.std())) for window in windows]

    rolling_pdf = series.rolling(["value"], [3, 20]).rows.orderBy("tie").toPandas()
    expected = [
        statistics
        for _, statistics in sorted(apply_per_series(rows, compute_expected).items())
    ]
    np.testing.assert_allclose(
        rolling_pdf[["value_roll20_mean", "value_roll20_std"]],
        expected,
        rtol=1e-12,
        atol=1e-9,
    )


def last_rolling_stddevs(spark, windows):
    """Return the rolling standard deviation at the last row of each five-value window."""
    rows = [
        (key, step, value)
        for key, window in enumerate(windows)
        for step, value in enumerate(window)
    ]
    series = Series.of(
        create_local_df(spark, rows, "key long, step long, value double"),
        ["key"],
        ["step"],
    )
    return (
        series.rolling(["value"], [5])
        .rows.where("step = 4")
        .orderBy("key")
        .toPandas()
        .value_roll5_std
    )


@pytest.mark.parametrize("places", [1, 4, 6])
def test_stddev_of_decimals_is_independent_of_offset_and_order(spark, places):
    rng, deltas = random.Random(5), [0, 3, 4, 11, 27]
    offsets = rng.sample(range(-90_000, 90_000), 50)
    windows = [
        [(offset + delta) / 10**places for delta in rng.sample(deltas, 5)]
        for offset in offsets
    ]

    (actual,) = set(last_rolling_stddevs(spark, windows))

    np.testing.assert_allclose(
        actual, stdev(Fraction(delta, 10**places) for delta in deltas), rtol=1e-15
    )


def test_stddev_keeps_full_precision_for_arbitrary_floats(spark):
    rng = random.Random(6)
    distributions = [(0.0, 1e-12), (9.5, 1e-7), (714.2, 0.3), (1e12, 1.0)]
    windows = [
        [*(rng.gauss(mean, sigma) for _ in range(4)), mean]
        for mean, sigma in distributions
    ]
    windows += [window[::-1] for window in windows]

    np.testing.assert_allclose(
        last_rolling_stddevs(spark, windows),
        [stdev(window) for window in windows],
        rtol=1e-14,
    )


def test_row_numbers_follow_descending_order_with_nulls_and_infinities(large_spark):
    values = [
        random.Random(tie).choice([None, -0.0, 0.0, 0.1, np.inf, -np.inf, tie / 7])
        for tie in range(600)
    ]
    df = create_local_df(large_spark, enumerate(values), "tie long, value double")

    numbered_df = add_row_numbers(
        df, [*nulls_last(-col("value")), "tie"], "place", after=10
    )

    expected_order = sorted(
        range(600), key=lambda tie: (values[tie] is None, -(values[tie] or 0), tie)
    )
    assert sorted(collect_tuples(numbered_df, "place", "tie")) == list(
        enumerate(expected_order, start=11)
    )


def test_cycle_lags_span_blocks_and_are_null_for_missing_cycles(spark):
    cycles = [-7, -2, 3, 4076, 4091, 4095, 4096, 4100, 4102, 8192]
    readings = create_local_df(
        spark,
        [(1, cycle, cycle) for cycle in cycles],
        "engine_id long, cycle long, own long",
    )

    lagged_df = with_cycle_lags(readings, "own", {"five": 5, "twenty": 20})

    expected = [
        (cycle, *(cycle - lag if cycle - lag in cycles else None for lag in (5, 20)))
        for cycle in cycles
    ]
    assert sorted(collect_tuples(lagged_df, "cycle", "five", "twenty")) == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(large_spark, how):
    readings = large_spark.range(900).selectExpr(
        "if(id < 300, 0, nullif(id % 40, 1)) AS engine_id", "id AS cycle"
    )
    engines = large_spark.range(0, 60, 2).selectExpr(
        "id AS engine_id", "id * 10 AS life"
    )

    joined_df = join_engines(readings, engines, how)

    assert "_salt" in get_executed_plan(
        joined_df
    ) and "Broadcast" not in get_executed_plan(joined_df)
    assert collect_tuples(joined_df.orderBy("cycle")) == collect_tuples(
        readings.join(engines, "engine_id", how).orderBy("cycle")
    )


def test_uniformly_distributed_keys_are_not_hot(large_spark):
    assert not find_hot_keys(
        large_spark.range(5000).selectExpr("id % 50 AS engine_id"), ["engine_id"]
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], [desc("id")], 2
    )

    assert ", Partial" in get_executed_plan(top_df).partition("Exchange")[2]
    assert sorted(collect_tuples(top_df)) == [(0, 96), (0, 98), (1, 97), (1, 99)]
