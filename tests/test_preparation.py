"""Tests for cleaning and feature engineering: hand-computed cases and a pandas reference for the master table."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from tests.support import load, table, collect_tuples
from wearwatch.functions import bands
from wearwatch.functions.frames import create_local_df
from wearwatch.functions.rounding import round_half_away, round_half_even
from wearwatch.operators import cleaning, features
from wearwatch.schema import FALLING_SENSORS, INFORMATIVE_SENSORS, STAGED_READINGS
from wearwatch.sources.inputs import read_table


def staged(spark, columns, rows):
    return table(
        spark,
        STAGED_READINGS,
        f"row_id {columns}",
        [(row_id, *row) for row_id, row in enumerate(rows)],
    )


def collect_column(df, column):
    return [value for (value,) in collect_tuples(df.orderBy("row_id"), column)]


def test_impute_computes_median_after_per_engine_fill(spark):
    rows = [
        (1, 1, 1.0),
        (1, 2, None),
        (1, 3, None),
        (1, 4, 9.0),
        (2, 1, None),
        (3, 1, None),
        (3, 2, 0.0),
    ]

    imputed, profiles = cleaning.impute(
        staged(spark, "engine_id cycle sensor_02", rows), ["sensor_02"]
    )

    assert collect_column(imputed, "sensor_02") == [1, 1, 1, 9, 1, 0, 0]
    assert collect_column(cleaning.impute(imputed, ["sensor_02"])[0], "sensor_02") == [
        1,
        1,
        1,
        9,
        1,
        0,
        0,
    ]
    assert profiles["sensor_02"].std == pytest.approx(
        np.std([1, 1, 1, 9, 1, 0, 0], ddof=1)
    )


@pytest.mark.parametrize("median_filled", [False, True])
def test_profiles_match_numpy_for_any_fraction_of_missing_values(
    large_spark, median_filled
):
    values = np.random.default_rng(5).normal(50, 9, (41, 8))
    for index, valid_count in enumerate([1, 2, 3, 4, 10, 21, 30, 41]):
        values[valid_count:, index] = np.nan
    df = create_local_df(
        large_spark,
        values.tolist(),
        ", ".join(f"c{index} double" for index in range(8)),
    )

    profiles = cleaning.profile_columns(df, df.columns, median_filled)

    for profile, column in zip(profiles.values(), values.T):
        column = (
            np.nan_to_num(column, nan=np.nanmedian(column))
            if median_filled
            else column[~np.isnan(column)]
        )
        assert [profile.q1, profile.median, profile.q3] == pytest.approx(
            np.quantile(column, [0.25, 0.5, 0.75])
        )
        assert profile.std == (
            pytest.approx(column.std(ddof=1), abs=1e-9) if len(column) > 1 else None
        )


def test_clipping_preserves_nulls_and_skips_sensors_without_finite_fences(spark):
    sensor_02 = [1.0, 2.0, 3.0, 4.0, math.inf, None]
    sensor_03 = [1.0, 2.0, math.inf, math.inf, -500.0, None]

    clipped = cleaning.clip_outliers(
        staged(spark, "sensor_02 sensor_03", zip(sensor_02, sensor_03)),
        INFORMATIVE_SENSORS,
    )

    assert collect_column(clipped, "sensor_02") == [1, 2, 3, 4, 10, None]
    assert collect_column(clipped, "sensor_03") == sensor_03


def test_ties_round_to_even_for_features_and_away_from_zero_for_reports(spark):
    df = spark.range(1).withColumn("cycle_pct", lit(0.125))
    rounded = df.select(
        round_half_even(lit(1 / 32), 4),
        bands.life_bucket(),
        *(
            expr(round_half_away(f"{value}D"))
            for value in (2.5, -2.5, 0.49999999999999994)
        ),
    )
    assert collect_tuples(rounded) == [(0.0312, 0.15, 3, -3, 0)]


def test_health_index_inverts_falling_sensors(spark):
    readings = staged(
        spark,
        "sensor_02 sensor_07",
        [(0.0, 8.0), (5.0, 8.0), (10.0, 4.0), (None, None)],
    )

    scored = features.add_health_index(
        readings, features.compute_finite_ranges(readings, INFORMATIVE_SENSORS)
    )

    assert collect_column(scored, "health_index") == [0, 0.25, 1, None]


@pytest.mark.parametrize(
    ("settings", "regimes"),
    [
        (
            [(0.0, 0.0), (1.0, 1.0), (2.0, 2.0), (3.0, None)],
            ["lo_lo", "lo_lo", "mid_hi", "hi_nan"],
        ),
        ([(5.0, 5.0), (5.0, 5.0), (math.inf, 5.0)], ["mid_lo", "mid_lo", "nan_lo"]),
    ],
)
def test_regime_bins_are_right_inclusive(spark, settings, regimes):
    readings = staged(spark, "op_setting_1 op_setting_2", settings)
    regime = features.operating_regime(
        features.compute_finite_ranges(readings, list(features.REGIME_BINS))
    )

    assert collect_column(readings.withColumn("regime", regime), "regime") == regimes


def build_pandas_master(data_dir):
    df = load(data_dir, "raw_train").query("cycle > 0").dropna(subset="engine_id")
    df = df.sort_values(["engine_id", "cycle", "row_id"]).set_index("row_id")
    values = (
        df[list(INFORMATIVE_SENSORS)]
        .groupby(df.engine_id)
        .ffill()
        .groupby(df.engine_id)
        .bfill()
    )
    master, scaled_sensors = {}, []
    for sensor, series in values.fillna(
        values.dropna(axis=1, how="all").median()
    ).items():
        with np.errstate(invalid="ignore"):
            q1, q3 = series.quantile([0.25, 0.75])
            if series.std() < 0.001 * abs(series.mean()):
                continue
        master[sensor] = (
            series.clip(q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1))
            if np.isfinite(q3 - q1)
            else series
        )
        finite_values = master[sensor].where(np.isfinite)
        scaled = (finite_values - finite_values.min()) / (
            finite_values.max() - finite_values.min()
        )
        scaled_sensors.append(1 - scaled if sensor in FALLING_SENSORS else scaled)
        lags = pd.concat(
            [finite_values.groupby(df.engine_id).shift(lag) for lag in range(20)],
            axis=1,
        )
        for window_size in (5, 10, 20):
            master[f"{sensor}_roll{window_size}_mean"] = lags.iloc[
                :, :window_size
            ].mean(axis=1)
            master[f"{sensor}_roll{window_size}_std"] = (
                lags.iloc[:, :window_size].std(axis=1).fillna(0)
            )
    max_cycle = df.groupby("engine_id").cycle.transform("max")
    master["health_index"] = pd.concat(scaled_sensors, axis=1).mean(axis=1).round(4)
    return pd.DataFrame(
        master
        | {"rul": max_cycle - df.cycle, "cycle_pct": (df.cycle / max_cycle).round(4)}
    ).sort_index()
