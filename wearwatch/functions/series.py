"""Skew-resistant window operations: lags, rolling windows, running sums, row numbers and null filling.

A window partitioned by engine sends all of an engine's rows to one task. ``Series`` instead splits each hot
series into slices of consecutive rows, processes them separately, and passes each slice the little state it
needs from the others. Slice boundaries only affect load balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    first,
    flatten,
    from_json,
    inline,
    isnull,
    last,
    lit,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from wearwatch.functions.frames import null_safe_join
from wearwatch.functions.rolling import add_rolling_statistics
from wearwatch.functions.skew import HotKeys, find_hot_keys, top_per_group
from wearwatch.runtime.scratch import persist_in_scope

_SLICE_COL = "_slice"
_SAMPLES_PER_SLICE = 16
_CYCLE_BLOCK_BITS = 12


@dataclass(frozen=True)
class Series:
    """Rows grouped by ``keys`` and ordered within each group. Methods are chainable; ``rows`` returns the result."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[Column, ...]
    hot: HotKeys
    is_retained: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> Series:
        """Create a series from ``df``. ``order`` is ascending, nulls first, and must be unique within a group."""
        order_cols = tuple(
            col(column) if isinstance(column, str) else column for column in order
        )
        hot_keys = find_hot_keys(df, keys)
        return cls(
            _assign_range_slices(df, hot_keys, order_cols) if hot_keys else df,
            tuple(keys),
            order_cols,
            hot_keys,
        )

    @property
    def rows(self) -> DataFrame:
        """The result DataFrame, including the columns added so far."""
        return self.frame.drop(_SLICE_COL)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Series:
        """Apply a row-wise transformation between window operations. It must preserve columns it does not use."""
        return replace(self, frame=func(self.frame))

    def retained(self) -> Series:
        """Persist the rows with a window operation's partitioning, so later ones shuffle only the hot series."""
        return replace(self, frame=persist_in_scope(self.frame), is_retained=True)

    def look_back(
        self,
        lookback: int,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        in_order: bool = False,
    ) -> Series:
        """Add window columns, such as lags or trailing aggregates, that read at most ``lookback`` preceding rows.

        With ``in_order``, each series is returned sorted, reusing the shuffle and sort that the window requires.
        """

        def add_window_columns(df: DataFrame) -> DataFrame:
            if in_order:
                repartition = df.repartitionByRange if self.hot else df.repartition
                df = repartition(*self._slice_keys).sortWithinPartitions(
                    *self._slice_keys, *self.order
                )
            return df.withColumns(build_columns(self._window))

        return self._with_borrowed(
            lambda: self._rows_before_slices(lookback), add_window_columns
        )

    def rolling(
        self, columns: Sequence[str], spans: Sequence[int], ddof: int = 1
    ) -> Series:
        """Add the rolling mean and standard deviation (sample by default) of ``columns`` for each span."""
        return self._with_borrowed(
            lambda: self._rows_before_slices(max(spans)),
            lambda df: add_rolling_statistics(
                df, self._slice_keys, self.order, columns, spans, ddof
            ),
        )

    def filled(self, columns: Sequence[str]) -> Series:
        """Forward-fill nulls, then backfill any leading ones. The ordering columns must not be null."""
        if not columns:
            return self
        # A context row has null ordering columns, so it sorts first. After the forward fill only
        # leading nulls remain, and they take the series' first non-null value.
        cumulative = _cumulative_window(self._window)
        unbounded = _unbounded_window(self._window)
        fill_exprs = {
            name: coalesce(
                last(name, True).over(cumulative), first(name, True).over(unbounded)
            )
            for name in columns
        }
        return self._with_borrowed(
            lambda: self._values_before_slices(columns),
            lambda df: df.withColumns(fill_exprs),
        )

    def sums(
        self,
        running: Mapping[str, Column] | None = None,
        whole: Mapping[str, Column] | None = None,
    ) -> Series:
        """Add cumulative sums (``running``) and per-series totals (``whole``). The values must not be null."""
        running, whole = dict(running or {}), dict(whole or {})
        values = running | whole

        def build_sums(
            window: WindowSpec, terms: Mapping[str, Column]
        ) -> dict[str, Column]:
            frames = {
                name: (
                    _cumulative_window(window)
                    if name in running
                    else _unbounded_window(window)
                )
                for name in terms
            }
            return {
                name: F.sum(term).over(frames[name]) for name, term in terms.items()
            }

        partial_df = self.frame.withColumns(build_sums(self._window, values))
        if not self.hot:
            return replace(self, frame=partial_df)

        slice_sums = {name: col(name) for name in values}
        per_slice = self._hot_rows.groupBy(*self._slice_keys)
        per_slice = per_slice.agg(
            *(F.sum(value).alias(name) for name, value in values.items())
        )
        offsets = {
            f"_other_{name}": total - slice_sums[name]
            for name, total in build_sums(self._slices, slice_sums).items()
        }
        totals = {name: expr(f"{name} + coalesce(_other_{name}, 0)") for name in values}
        return self._corrected(
            partial_df, per_slice.withColumns(offsets).drop(*values), totals
        )

    def with_maximum(self, output_col: str, input_col: str) -> Series:
        """Add the per-series maximum of ``input_col``. This needs no shuffle after another window operation."""
        partial_df = self.frame.withColumn(
            output_col, F.max(input_col).over(_unbounded_window(self._window))
        )
        if not self.hot:
            return replace(self, frame=partial_df)
        slice_max_df = self._hot_rows.groupBy(*self._slice_keys).agg(
            F.max(input_col).alias("_greatest")
        )
        series_max_df = slice_max_df.withColumn(
            "_greatest", F.max("_greatest").over(_unbounded_window(self._slices))
        )
        return self._corrected(
            partial_df, series_max_df, {output_col: coalesce("_greatest", output_col)}
        )

    def numbered(self, output_col: str) -> Series:
        """Add a 1-based row number within each series."""
        return self.sums(running={output_col: lit(1)})

    @property
    def _slice_keys(self) -> list[str]:
        return [*self.keys, _SLICE_COL] if self.hot else list(self.keys)

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._slice_keys).orderBy(*self.order)

    @property
    def _slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE_COL)

    @property
    def _hot_rows(self) -> DataFrame:
        return self.frame.filter(self.hot.match)

    def _corrected(
        self,
        partial_df: DataFrame,
        per_slice_df: DataFrame,
        corrections: Mapping[str, Column],
    ) -> Series:
        """Correct partial results by broadcasting one row per slice. The shuffle partition count bounds its size."""
        joined_df = null_safe_join(
            partial_df, broadcast(per_slice_df), self._slice_keys
        )
        return replace(
            self, frame=joined_df.withColumns(corrections).select(*partial_df.columns)
        )

    def _with_borrowed(
        self,
        get_context: Callable[[], DataFrame],
        func: Callable[[DataFrame], DataFrame],
    ) -> Series:
        """Prepend context rows from earlier slices to each slice, apply a window operation, then drop those rows."""
        if not self.hot:
            return self.transform(func)
        input_df = self._hot_rows if self.is_retained else self.frame
        padded_df = input_df.unionByName(
            get_context().withColumn("_borrowed", lit(True)), allowMissingColumns=True
        )
        result_df = func(padded_df).filter("_borrowed IS NULL").drop("_borrowed")
        if self.is_retained:
            result_df = func(self.frame.filter(isnull(_SLICE_COL))).unionByName(
                result_df
            )
        return replace(self, frame=result_df)

    def _rows_before_slices(self, lookback: int) -> DataFrame:
        """Copy into each slice the tails of the previous ``lookback`` slices, since each may hold only one row."""
        descending = [column.desc() for column in self.order]
        tails = top_per_group(
            self._hot_rows, self._slice_keys, descending, lookback
        ).groupBy(*self._slice_keys)
        tails = tails.agg(collect_list(struct(*self.rows.columns)).alias("_tail"))
        preceding_rows = flatten(
            collect_list("_tail").over(self._slices.rowsBetween(-max(lookback, 1), -1))
        )
        return tails.select(_SLICE_COL, preceding_rows.alias("_tail")).select(
            _SLICE_COL, inline("_tail")
        )

    def _values_before_slices(self, columns: Sequence[str]) -> DataFrame:
        """Return one row per slice with the last non-null values before it, falling back to the series' first ones.

        A slice's first and last rows per null bitmask contain every column's first and last non-null value.
        Finding them compares positions once per row rather than once per column.
        """
        null_mask = expr(
            " + ".join(
                f"nvl2({name}, {1 << index}, 0)" for index, name in enumerate(columns)
            )
        )
        row = struct(struct(*self.order).alias("_position"), *columns)
        boundary_rows = self._hot_rows.groupBy(*self._slice_keys, null_mask)
        boundary_rows = boundary_rows.agg(array(F.min(row), F.max(row)).alias("_ends"))
        agg_exprs = [
            expr(f"{agg_func}({name}, nvl2({name}, _position, NULL)) AS {prefix}{name}")
            for name in columns
            for agg_func, prefix in (("min_by", "_first_"), ("max_by", "_last_"))
        ]
        per_slice_df = (
            boundary_rows.select(*self._slice_keys, inline("_ends"))
            .groupBy(*self._slice_keys)
            .agg(*agg_exprs)
        )
        preceding = self._slices.rowsBetween(Window.unboundedPreceding, -1)
        unbounded = _unbounded_window(self._slices)
        fill_exprs = {
            name: coalesce(
                last(f"_last_{name}", True).over(preceding),
                first(f"_first_{name}", True).over(unbounded),
            )
            for name in columns
        }
        return per_slice_df.withColumns(fill_exprs).select(*self._slice_keys, *columns)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _assign_range_slices(
    df: DataFrame, hot_keys: HotKeys, order: Sequence[Column]
) -> DataFrame:
    """Sample the hot series to choose range boundaries, then assign each hot row a slice by binary search."""
    sort_key = struct(
        *hot_keys.keys,
        *(column.alias(f"_order_{index}") for index, column in enumerate(order)),
    )
    position_type = df.select(sort_key).schema[0].dataType.simpleString()
    keyed_df = df.withColumn(
        "_position", when(hot_keys.match, sort_key.cast(position_type))
    )
    position = col("_position")

    stride = max(1, hot_keys.piece_rows // _SAMPLES_PER_SLICE)
    sample_df = keyed_df.filter(hot_keys.match & (xxhash64(*order) % stride == 0))
    row_number = F.row_number().over(
        Window.partitionBy(*hot_keys.keys).orderBy(position)
    )
    boundaries_df = sample_df.withColumn("_place", row_number).filter(
        f"_place % {hot_keys.piece_rows // stride} = 0"
    )
    json_boundaries = [
        boundary for (boundary,) in boundaries_df.select(to_json(position)).collect()
    ]
    # Spark constant-folds this into a single literal, regardless of the column types.
    boundaries = sort_array(
        from_json(lit(f"[{','.join(json_boundaries)}]"), f"array<{position_type}>")
    )

    def bisect_step(index: Column, step: Column) -> Column:
        return when(
            try_element_at(boundaries, index + step) <= position, index + step
        ).otherwise(index)

    steps = [
        1 << power
        for power in reversed(range(max(1, len(json_boundaries).bit_length())))
    ]
    slice_id = when(position.isNotNull(), aggregate(lit(steps), lit(0), bisect_step))
    return keyed_df.withColumn(_SLICE_COL, slice_id).drop("_position")


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Number all rows consecutively in ascending ``order``, starting at ``after + 1``."""
    numbered_df = Series.of(df, [], order).numbered(output_col).rows
    return (
        numbered_df.withColumn(output_col, col(output_col) + after)
        if after
        else numbered_df
    )


def nulls_last(column: Column) -> list[Column]:
    """Return ascending sort keys that put nulls last. Negate a numeric column to sort it descending."""
    return [column.isNull(), column]


def with_cycle_lags(
    readings_df: DataFrame, input_col: str, offsets: Mapping[str, int]
) -> DataFrame:
    """Add a lag column per entry in ``offsets``: the engine's ``input_col`` value exactly that many cycles earlier.

    The value is null if that cycle is missing. Engine and cycle must be a unique key, so partitioning by
    fixed-size blocks of cycles bounds a task's rows. Readings near the end of a block are replicated into the
    next, and all offsets share one shuffle.
    """
    block_cycles = 1 << _CYCLE_BLOCK_BITS
    max_lag = max(offsets.values())
    if min(offsets.values()) < 1 or max_lag > block_cycles:
        raise ValueError(f"Offsets must be between 1 and {block_cycles} cycles")
    block_id = f"shiftright(cycle, {_CYCLE_BLOCK_BITS})"
    in_overlap = f"pmod(cycle, {block_cycles}) >= {block_cycles - max_lag}"
    replicated_df = readings_df.selectExpr(
        "*", f"explode(if({in_overlap}, array(0, 1), array(0))) AS _lent"
    )
    window = Window.partitionBy("engine_id", expr(f"{block_id} + _lent")).orderBy(
        "cycle"
    )
    lag_exprs = {
        name: F.max(input_col).over(window.rangeBetween(-lag, -lag))
        for name, lag in offsets.items()
    }
    return replicated_df.withColumns(lag_exprs).filter("_lent = 0").drop("_lent")
