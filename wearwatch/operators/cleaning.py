"""Validation, imputation, sensor screening and outlier clipping of staged readings.

Fleet-wide statistics are computed once by ``profile_columns`` and then applied to the rows as literals.
All steps downstream of ``filter_valid_readings`` assume it has already converted NaN to null.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from wearwatch.functions import sql_text
from wearwatch.functions.frames import create_local_df
from wearwatch.functions.quantiles import (
    interpolate_quantile,
    rank_distinct_values,
    bracketing_values_sql,
)
from wearwatch.functions.series import Series
from wearwatch.runtime.scratch import materialize, scratch_scope
from wearwatch.schema import SENSORS, SETTINGS
from wearwatch.settings import DEFAULTS, FeatureSettings

HAS_VALID_KEYS = "engine_id IS NOT NULL AND cycle > 0"

# Avoids division by zero in the coefficient of variation when a sensor's mean is zero.
_MEAN_EPSILON = 1e-9


class Bounds(NamedTuple):
    """A closed interval."""

    low: float
    high: float


@dataclass(frozen=True)
class ColumnProfile:
    """Exact fleet-wide statistics for one sensor or setting. Undefined statistics are ``None``."""

    median: float | None = None
    q1: float | None = None
    q3: float | None = None
    mean: float | None = None
    std: float | None = None
    extremes: Bounds | None = None
    finite_extremes: Bounds | None = None

    @property
    def variation(self) -> float | None:
        """The coefficient of variation: standard deviation divided by the absolute mean."""
        return None if self.std is None else self.std / (abs(self.mean) + _MEAN_EPSILON)

    def fences(self, iqr_factor: float) -> Bounds | None:
        """Return the Tukey fences ``iqr_factor`` IQRs beyond the quartiles, or ``None`` unless both are finite."""
        if self.q1 is None or self.q3 is None:
            return None
        margin = iqr_factor * (self.q3 - self.q1)
        fences = Bounds(self.q1 - margin, self.q3 + margin)
        return fences if all(map(math.isfinite, fences)) else None


def invalid_key_reason(engine_id: str = "engine_id", cycle: str = "cycle") -> Column:
    """Return the rejection reason, ``bad_cycle`` (checked first) or ``no_engine``, or null if the key is valid."""
    return expr(
        f"CASE WHEN ({cycle} > 0) IS NOT TRUE THEN 'bad_cycle' WHEN {engine_id} IS NULL THEN 'no_engine' END"
    )


def filter_valid_readings(staged_df: DataFrame) -> DataFrame:
    """Filter to readings with an engine ID and a positive cycle, and convert NaN to null. Duplicates are kept."""
    measurement_cols = {*SETTINGS, *SENSORS}
    return staged_df.filter(HAS_VALID_KEYS).selectExpr(
        *(
            (
                f"{sql_text.nan_to_null(name)} AS {name}"
                if name in measurement_cols
                else name
            )
            for name in staged_df.columns
        )
    )


def build_engine_series(readings: DataFrame) -> Series:
    """Partition readings by engine and order them by cycle, using ``row_id`` as a tiebreaker if present."""
    order_cols = ["cycle", "row_id"] if "row_id" in readings.columns else ["cycle"]
    return Series.of(readings, ["engine_id"], order_cols)


def fill_within_engines(readings: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Forward-fill, then backward-fill, missing sensor values within each engine."""
    return build_engine_series(readings).filled(sensors).rows


def profile_columns(
    readings: DataFrame, columns: Sequence[str], median_filled: bool = False
) -> dict[str, ColumnProfile]:
    """Compute all statistics needed for cleaning in a single pass over the readings.

    If ``median_filled`` is set, the statistics describe the columns after median imputation.
    This needs no second pass: after inserting m copies of the median, the value at rank r is the median
    clamped between the original values at ranks r - m and r.
    """
    imputed_count = "if(value_count > 0, missing_count, 0)" if median_filled else "0"
    quartile_ranks = [
        f"(value_count + {imputed_count} - 1) * {q}D - {offset}"
        for q in (0.25, 0.75)
        for offset in (0, imputed_count)
    ]
    finite_expr = sql_text.finite_or_null("value")
    agg_exprs = {
        "around": bracketing_values_sql(["(value_count - 1) * 0.5D", *quartile_ranks]),
        "present": "max(value_count)",
        "added": f"max({imputed_count})",
        "mean": "max(try_divide(value_sum, value_count))",
        "scatter": "sum(copies * pow(value - try_divide(value_sum, value_count), 2))",
        "extremes": "array(min(value), max(value))",
        "finite_extremes": f"array(min({finite_expr}), max({finite_expr}))",
    }
    with scratch_scope():
        per_column = rank_distinct_values(readings, columns).groupBy("sensor")
        stats_rows = per_column.agg(
            *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
        ).collect()
    profiles = {row.sensor: _parse_profile(row) for row in stats_rows if row.present}
    return {name: profiles.get(name, ColumnProfile()) for name in columns}


def _parse_profile(row: Row) -> ColumnProfile:
    def values_at_rank(rank: int) -> list[float]:
        return [run.value for run in row.around if run.first <= rank <= run.last]

    def imputed_value_at_rank(rank: int) -> float:
        return min(
            [*values_at_rank(rank), max([median, *values_at_rank(rank - row.added)])]
        )

    count = row.present + row.added
    median = interpolate_quantile(
        0.5, row.present, lambda rank: values_at_rank(rank)[0]
    )
    q1, q3 = (
        interpolate_quantile(q, count, imputed_value_at_rank) for q in (0.25, 0.75)
    )
    extremes = Bounds(*row.extremes)
    finite_extremes = (
        None if None in row.finite_extremes else Bounds(*row.finite_extremes)
    )
    if count < 2 or extremes != finite_extremes:
        mean = std = None
    elif extremes.low == extremes.high:
        mean, std = extremes.low, 0.0
    else:
        delta = median - row.mean
        mean = row.mean + delta * row.added / count
        std = math.sqrt(
            (row.scatter + delta * delta * row.present * row.added / count)
            / (count - 1)
        )
    return ColumnProfile(
        None if math.isnan(median) else median,
        q1,
        q3,
        mean,
        std,
        extremes,
        finite_extremes,
    )


def fill_with_constants(
    readings: DataFrame, fill_values: Mapping[str, float | None]
) -> DataFrame:
    """Fill nulls in each column of ``fill_values`` with its constant."""
    return readings.withColumns(
        {
            name: expr(f"coalesce({name}, {sql_text.double(value)})")
            for name, value in fill_values.items()
        }
    )


def impute(
    readings: DataFrame, sensors: Sequence[str] = SENSORS
) -> tuple[DataFrame, dict[str, ColumnProfile]]:
    """Impute sensor values within each engine, falling back to the fleet median if the engine has none.

    Returns the imputed readings and their column profiles.
    """
    filled_df = materialize(fill_within_engines(readings, sensors))
    profiles = profile_columns(filled_df, sensors, median_filled=True)
    return (
        fill_with_constants(
            filled_df, {sensor: profile.median for sensor, profile in profiles.items()}
        ),
        profiles,
    )


def get_drop_reason(
    sensor: str, profile: ColumnProfile, settings: FeatureSettings = DEFAULTS
) -> str | None:
    """Return the reason to drop a sensor, or ``None`` to keep it. Undefined variation does not count as low."""
    if sensor in settings.constant_sensors:
        return "listed"
    if profile.variation is not None and profile.variation < settings.min_variation:
        return "low_variation"
    return None


def drop_constant_sensors(
    readings: DataFrame,
    profiles: Mapping[str, ColumnProfile],
    settings: FeatureSettings = DEFAULTS,
) -> DataFrame:
    """Drop sensor columns that are configured as constant or have low variation."""
    return readings.drop(
        *(
            name
            for name, profile in profiles.items()
            if get_drop_reason(name, profile, settings)
        )
    )


def build_screening_report(
    spark: SparkSession,
    profiles: Mapping[str, ColumnProfile],
    settings: FeatureSettings = DEFAULTS,
) -> DataFrame:
    """Report each sensor's variation statistics, drop reason and dropped flag."""
    reasons = {
        sensor: get_drop_reason(sensor, profile, settings)
        for sensor, profile in profiles.items()
    }
    return create_local_df(
        spark,
        [
            (
                sensor,
                profile.mean,
                profile.std,
                profile.variation,
                reasons[sensor],
                bool(reasons[sensor]),
            )
            for sensor, profile in profiles.items()
        ],
        "sensor string, mean_val double, std_val double, variation double, reason string, dropped boolean",
    )


def clip_to_fences(
    readings: DataFrame, fences: Mapping[str, Bounds | None]
) -> DataFrame:
    """Clip each column to its fences. Nulls and columns without fences are unchanged."""
    return readings.withColumns(
        {
            name: expr(sql_text.clamp(name, *bounds))
            for name, bounds in fences.items()
            if bounds
        }
    )


def clip_outliers(
    readings: DataFrame,
    sensors: Sequence[str],
    iqr_factor: float = DEFAULTS.fence_factor,
) -> DataFrame:
    """Clip each sensor to the Tukey fences computed from its exact fleet-wide quartiles."""
    profiles = profile_columns(readings, sensors)
    return clip_to_fences(
        readings,
        {sensor: profile.fences(iqr_factor) for sensor, profile in profiles.items()},
    )


def count_outliers(
    readings: DataFrame,
    sensors: Sequence[str],
    iqr_factor: float = DEFAULTS.fence_factor,
) -> DataFrame:
    """Return each sensor's quartiles, fences and the number of values that would be clipped."""
    limits = {
        sensor: (
            (profile.q1, profile.q3, *fences)
            if (fences := profile.fences(iqr_factor))
            else (None,) * 4
        )
        for sensor, profile in profile_columns(readings, sensors).items()
    }
    count_exprs = [
        f"array(count_if({sensor} < {sql_text.double(low)}), count_if({sensor} > {sql_text.double(high)}))"
        for sensor, (*_, low, high) in limits.items()
    ]
    outlier_counts = dict(
        zip(limits, readings.selectExpr(*count_exprs).first(), strict=True)
    )
    total_clipped = sum(map(sum, outlier_counts.values()))
    return create_local_df(
        readings.sparkSession,
        [
            (sensor, *limits[sensor], *outlier_counts[sensor], total_clipped)
            for sensor in limits
        ],
        "sensor string, q1 double, q3 double, lower_fence double, upper_fence double, "
        "below_count long, above_count long, total_clipped long",
    )
