"""Feature engineering for readings: rolling statistics, the health index and the operating regime."""

from collections.abc import Collection, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit

from wearwatch.functions import sql_text
from wearwatch.functions.bands import case_when
from wearwatch.functions.rounding import round_half_even
from wearwatch.operators.cleaning import Bounds, build_engine_series
from wearwatch.schema import FALLING_SENSORS
from wearwatch.settings import DEFAULTS

Ranges = Mapping[str, Bounds | None]

# The operating settings that define a regime, mapped to the labels of their equal-width bins.
REGIME_BINS = {"op_setting_1": ("lo", "mid", "hi"), "op_setting_2": ("lo", "hi")}
MISSING_BIN = "nan"
REGIMES = tuple("_".join(bins) for bins in product(*REGIME_BINS.values()))


def add_rolling_features(
    readings: DataFrame,
    sensors: Sequence[str],
    window_sizes: Sequence[int] = DEFAULTS.rolling_spans,
) -> DataFrame:
    """Add each sensor's rolling mean and sample standard deviation per engine, for each window size.

    Windows are row-based, include the current reading and are shorter at the start of a series. Nulls are
    ignored, and the standard deviation of fewer than two values is 0.
    """
    return build_engine_series(readings).rolling(sensors, window_sizes).rows


def compute_finite_ranges(
    readings: DataFrame, columns: Sequence[str]
) -> dict[str, Bounds | None]:
    """Return the min and max of each column's finite values, or ``None`` if it has none."""
    finite_exprs = [sql_text.finite_or_null(name) for name in columns]
    min_max = readings.selectExpr(
        *(f"array(min({expr}), max({expr}))" for expr in finite_exprs)
    ).first()
    return {
        name: None if None in pair else Bounds(*pair)
        for name, pair in zip(columns, min_max, strict=True)
    }


def norm_name(sensor: str) -> str:
    """Return a sensor's normalised column name, e.g. ``norm_02`` for ``sensor_02``."""
    return sensor.replace("sensor", "norm")


def add_normalised(
    readings: DataFrame,
    ranges: Ranges,
    falling_sensors: Collection[str] = FALLING_SENSORS,
) -> DataFrame:
    """Add min-max scaled sensor columns, where 0 is least worn and 1 is most worn. Non-finite values become null."""

    def build_scaling_sql(sensor: str, bounds: Bounds | None) -> str:
        if bounds is None:
            return sql_text.double(None)
        width = sql_text.double(bounds.high - bounds.low or 1.0)
        scaled = f"({sql_text.finite_or_null(sensor)} - {sql_text.double(bounds.low)}) / {width}"
        return f"1 - {scaled}" if sensor in falling_sensors else scaled

    return readings.selectExpr(
        "*",
        *(
            f"{build_scaling_sql(sensor, bounds)} AS {norm_name(sensor)}"
            for sensor, bounds in ranges.items()
        ),
    )


def add_health_index(
    readings: DataFrame,
    ranges: Ranges,
    falling_sensors: Collection[str] = FALLING_SENSORS,
) -> DataFrame:
    """Add the normalised sensors, ``sensors_used`` and ``health_index`` (their mean, rounded to four decimals)."""
    norm_cols = [norm_name(sensor) for sensor in ranges]
    sum_sql = " + ".join(f"coalesce({name}, 0)" for name in norm_cols) or "0"
    count_sql = " + ".join(f"int({name} IS NOT NULL)" for name in norm_cols) or "0"
    health = round_half_even(F.expr(f"try_divide({sum_sql}, {count_sql})"), 4)
    health_cols = {
        "sensors_used": F.expr(f"bigint({count_sql})"),
        "health_index": health,
    }
    return add_normalised(readings, ranges, falling_sensors).withColumns(health_cols)


def operating_regime(ranges: Ranges) -> Column:
    """Return a reading's operating regime label, e.g. ``mid_lo``.

    Values on a bin edge go to the lower bin, and out-of-range values go to the first or last bin. A constant
    setting goes to the middle bin, or the lower one if there are two.
    """
    return concat_ws(
        "_",
        *(
            _assign_bin(setting, ranges[setting], bins)
            for setting, bins in REGIME_BINS.items()
        ),
    )


def _assign_bin(setting: str, bounds: Bounds | None, bins: Sequence[str]) -> Column:
    if bounds is None:
        return lit(MISSING_BIN)
    value = F.expr(sql_text.finite_or_null(setting))
    if bounds.low == bounds.high:
        cases = [
            (value < bounds.low, bins[0]),
            (value == bounds.low, bins[(len(bins) - 1) // 2]),
        ]
    else:
        width = (bounds.high - bounds.low) / len(bins)
        cases = [
            (value <= bounds.low + edge * width, name)
            for edge, name in enumerate(bins[:-1], start=1)
        ]
    return case_when([(value.isNull(), MISSING_BIN), *cases], bins[-1])
