"""Rolling means and standard deviations of many columns at once.

Spark recomputes a sliding window frame for every row, which for 84 features is over ten times slower than the
same aggregation on Arrow batches. Spark still partitions and sorts the rows, and a task holds one batch at a time.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number
from pyspark.sql.types import DoubleType, StructField, StructType

from wearwatch.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_POSITION_COL = "_place"
# Values with up to six decimal places differ by an integer number of millionths.
_MILLION = 1e6
# A double has 15 significant digits, so six-decimal values cannot be detected at or above this magnitude.
_DECIMAL_LIMIT = 1e9


def rolling_names(names: Sequence[str], spans: Sequence[int]) -> list[str]:
    """Return the names of the columns that ``add_rolling_statistics`` adds."""
    return [
        f"{name}_roll{span}_{statistic}"
        for name, span, statistic in product(names, spans, ("mean", "std"))
    ]


def add_rolling_statistics(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    names: Sequence[str],
    spans: Sequence[int],
    ddof: int = 1,
) -> DataFrame:
    """Add each named column's mean and sample standard deviation over its group's last ``span`` rows.

    Null and non-finite values are ignored but count towards the window size. The mean is null if there are no
    valid values. The standard deviation is exactly 0 if there are fewer than two, or if all are equal. Set
    ``ddof`` to 0 for the population standard deviation.
    """
    stat_fields = [
        StructField(name, DoubleType()) for name in rolling_names(names, spans)
    ]
    # Unlike an explicit repartition, the window skips the shuffle and sort if the input is already partitioned and sorted.
    sorted_df = df.withColumn(
        _POSITION_COL, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return sorted_df.mapInArrow(
        partial(_roll, names, spans, ddof), StructType(df.schema.fields + stat_fields)
    )


def _roll(
    names: Sequence[str],
    spans: Sequence[int],
    ddof: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    overlap = []
    for batch in batches:
        combined = pa.concat_batches([*overlap, batch])
        overlap, overlap_rows = [combined[-max(spans) :]], len(combined) - len(batch)
        preceding_rows = combined[_POSITION_COL].to_numpy() - 1
        stat_arrays = [
            pa.array(statistic[overlap_rows:], from_pandas=True)
            for name in names
            for statistic in _compute_window_statistics(
                combined[name].to_numpy(zero_copy_only=False),
                preceding_rows,
                spans,
                ddof,
            )
        ]
        input_batch = batch.drop_columns(_POSITION_COL)
        yield pa.record_batch(
            input_batch.columns + stat_arrays,
            input_batch.schema.names + rolling_names(names, spans),
        )


def _last_true_index(mask: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(mask)) * mask)


def _compute_window_statistics(
    values: np.ndarray, preceding_rows: np.ndarray, spans: Sequence[int], ddof: int
) -> list[np.ndarray]:
    """Return the rolling mean and standard deviation for each span.

    Sums use offsets from the frame's latest valid value to avoid catastrophic cancellation on large, steady readings.

    A double only approximates the decimal that a sensor wrote, and that error would add noise to the last digits of
    every standard deviation. Differences between two decimals are therefore computed exactly, in millionths; others
    are left unrounded. Frames with the same spread then have identical results, which a columnar file stores once.
    """
    is_valid = np.isfinite(values)
    values = np.where(is_valid, values, 0.0)
    is_decimal = (np.abs(values) < _DECIMAL_LIMIT) & (
        np.rint(values * _MILLION) / _MILLION == values
    )
    last_valid_index = _last_true_index(is_valid)
    reference = values[last_valid_index]
    reference_is_decimal = is_decimal[last_valid_index]
    count, offset_sum, scaled_sum, scaled_sum_sq = np.zeros((4, len(values)))
    stats_by_span = {}
    for lag in range(max(spans)):
        lagged = slice(max(len(values) - lag, 0))
        in_frame = is_valid[lagged] & (preceding_rows[lag:] >= lag)
        offset = (values[lagged] - reference[lag:]) * in_frame
        scaled_offset = offset * _MILLION
        np.rint(
            scaled_offset,
            out=scaled_offset,
            where=is_decimal[lagged] & reference_is_decimal[lag:],
        )
        count[lag:] += in_frame
        offset_sum[lag:] += offset
        scaled_sum[lag:] += scaled_offset
        scaled_sum_sq[lag:] += scaled_offset * scaled_offset
        if lag + 1 in spans:
            mean = np.where(
                count > 0, reference + offset_sum / np.maximum(count, 1), np.nan
            )
            variance = np.maximum(
                count * scaled_sum_sq - scaled_sum * scaled_sum, 0
            ) / np.maximum(count * (count - ddof), 1)
            stats_by_span[lag + 1] = mean, np.sqrt(variance) / _MILLION
    return [statistic for span in spans for statistic in stats_by_span[span]]
