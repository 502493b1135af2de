"""Dashboard measures, computed for any filter selection and for all groups at once.

A measure with its own predicate on a column, such as the count of engines with a *Critical* reading, overrides the
selection's filter on that column and keeps the other filters. Grouping columns act as filters in the same way.
"""

from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from wearwatch.functions import bands
from wearwatch.functions.frames import null_safe_join
from wearwatch.functions.skew import join_engines
from wearwatch.operators.star import NO_FILTERS, Selection, StarModel
from wearwatch.operators.views import RATE_SPAN
from wearwatch.runtime.sizing import fits_broadcast, materialize_if_large

# Lookback for an engine's recent health: its last cycle plus this many preceding cycles.
RECENT_CYCLES = 20
_CYCLE_BLOCK_BITS = 6

IS_CRITICAL = "health_stage = 'Critical'"
IS_CRITICAL_OR_SEVERE = "health_stage IN ('Critical', 'Severe')"
IS_AT_RISK = f"health_index > {bands.AT_RISK_HEALTH}D"


class _GroupAggregates:
    """Intermediate aggregates used to compute measures, each keyed by the grouping columns that affect it.

    A single scan pre-aggregates the fact table to one row per group, engine and stage. Only ``late_health``
    needs a second scan, because it depends on each group's last cycle.
    """

    def __init__(self, model: StarModel, selection: Selection, by: Sequence[str]):
        self.model = model
        self.selection = selection
        self.by = list(by)
        self._passes = selection.fact_condition

    @cached_property
    def _readings(self) -> DataFrame:
        """The selected engines' readings that any measure may need, joined to the summary's grouping columns."""
        fact = self.model.fact.filter(
            self._passes("health_stage", "health_index", "cycle")
        )
        summary_cols = [name for name in self.by if name not in fact.columns]
        if not summary_cols:
            return self.model.of_chosen_engines(fact, self.selection)
        engines = self.model.chosen_engines(self.selection).select(
            "engine_id", *summary_cols
        )
        return join_engines(
            fact, engines, "inner" if self.selection.summary else "left"
        )

    @cached_property
    def _per_engine(self) -> DataFrame:
        is_selected = self._passes()
        rul, health, cycle = (
            when(is_selected, col(name))
            for name in ("rul_capped", "health_index", "cycle")
        )
        partials = self._readings.groupBy(
            *dict.fromkeys([*self.by, "engine_id", "health_stage"])
        ).agg(
            bool_or(is_selected).alias("_is_selected"),
            bool_or(self._passes("health_stage")).alias("_is_in_stage"),
            bool_or(self._passes("health_index") & expr(IS_AT_RISK)).alias(
                "_is_at_risk"
            ),
            F.sum(rul).alias("_rul_sum"),
            count(rul).alias("_rul_count"),
            F.sum(health).alias("_health_sum"),
            count(health).alias("_health_count"),
            F.max(health).alias("_peak_health"),
            F.max(cycle).alias("_last_cycle"),
        )
        return materialize_if_large(partials)

    def _keys(self, excluded_col: str) -> list[str]:
        return [name for name in self.by if name != excluded_col]

    def selected(self) -> DataFrame:
        """Aggregate the readings that match all filters, returning one row per output group."""
        groups = self._per_engine.filter("_is_selected").groupBy(*self.by)
        return groups.agg(
            expr("try_divide(sum(_rul_sum), sum(_rul_count)) AS _mean_rul"),
            expr("try_divide(sum(_health_sum), sum(_health_count)) AS _mean_health"),
            expr("max(_peak_health) AS _peak_health"),
            expr("max(health_stage) AS _greatest_stage"),
            expr("max(engine_id) AS _last_engine"),
            expr("max(_last_cycle) AS _last_cycle"),
        )

    def in_any_stage(self) -> DataFrame:
        """Count the engines with Critical or Severe readings, ignoring the stage filter."""
        groups = self._per_engine.filter(
            f"_is_in_stage AND {IS_CRITICAL_OR_SEVERE}"
        ).groupBy(*self._keys("health_stage"))
        return groups.agg(
            expr(f"count_if({IS_CRITICAL}) AS _critical"),
            expr("count(DISTINCT engine_id) AS _endangered"),
        )

    def at_any_health(self) -> DataFrame:
        """Count the engines at risk, ignoring the health index filter."""
        groups = self._per_engine.filter("_is_at_risk").groupBy(
            *self._keys("health_index")
        )
        return groups.agg(expr("count(DISTINCT engine_id) AS _at_risk"))

    def late_health(self) -> DataFrame:
        """Return each group's mean health at its last cycle and ten cycles earlier, and its last engine's recent mean.

        The first two ignore the cycle filter. Only readings within the lookback window are aggregated.
        """
        keys = self._keys("cycle")
        last_block = shiftright("_last_cycle", _CYCLE_BLOCK_BITS)
        blocks = sequence(
            shiftright(col("_last_cycle") - RECENT_CYCLES, _CYCLE_BLOCK_BITS),
            last_block,
        )
        target_blocks = self.selected().select(
            *keys, "_last_engine", "_last_cycle", explode(blocks).alias("_block")
        )
        readings = self._readings.filter(self._passes("cycle"))
        if fits_broadcast(target_blocks):
            target_blocks = broadcast(target_blocks)
        elif keys and "cycle" not in (*self.by, *self.selection.fact):
            # Spark pushes this rank limit below the shuffle, so only each group's latest cycles are shuffled.
            recency_rank = dense_rank().over(
                Window.partitionBy(*keys).orderBy(desc("cycle"))
            )
            readings = readings.withColumn("_age", recency_rank).filter(
                f"_age <= {RECENT_CYCLES + 1}"
            )
        binned = readings.withColumn("_block", shiftright("cycle", _CYCLE_BLOCK_BITS))
        candidates = null_safe_join(binned, target_blocks, [*keys, "_block"], "inner")
        lookback = 0 if "cycle" in self.by else RECENT_CYCLES
        is_recent = self._passes() & expr(
            f"engine_id = _last_engine AND _back <= {lookback}"
        )
        group_keys = [
            col("_last_cycle").alias(name) if name == "cycle" else name
            for name in self.by
        ]
        return (
            candidates.withColumn("_back", expr("_last_cycle - cycle"))
            .filter(f"_back BETWEEN 0 AND {RECENT_CYCLES}")
            .groupBy(*group_keys)
            .agg(
                expr("avg(health_index) FILTER (WHERE _back = 0) AS _current_health"),
                expr(
                    f"avg(health_index) FILTER (WHERE _back = {RATE_SPAN}) AS _previous_health"
                ),
                avg(when(is_recent, col("health_index"))).alias("_recent_health"),
            )
        )

    def engines(self) -> DataFrame:
        """Aggregate the selected summary rows. Fact table filters do not apply."""
        summary = self.model.chosen_engines(self.selection)
        return summary.groupBy(
            *(name for name in self.by if name in summary.columns)
        ).agg(
            expr("count(engine_id) AS _engines"),
            expr("max(total_rul) AS _longest_life"),
            expr("max(max_cycle) AS _max_cycle"),
        )

    def whole_fleet(self) -> DataFrame:
        """Return the mean lifespan of all engines, ignoring the selection."""
        return self.model.summary.agg(expr("avg(total_rul) AS _fleet_life"))

    def attach(self, df: DataFrame, aggregates: DataFrame) -> DataFrame:
        """Join each row to its group's aggregates. Ungrouped aggregates are a single row, added to every row."""
        join_keys = [name for name in self.by if name in aggregates.columns]
        if join_keys:
            return null_safe_join(df, aggregates, join_keys)
        global_aggregates = aggregates.select(struct("*")).scalar()
        return df.withColumn("_only_row", global_aggregates).select(
            *df.columns, "_only_row.*"
        )


class _Measure(NamedTuple):
    formula: Callable[[], Column]
    needs: tuple[Callable[[_GroupAggregates], DataFrame], ...] = ()


def risk_share(critical_or_severe_col: str, total_col: str) -> Column:
    """Return the fraction of engines in the Critical or Severe stage, or 0 if there are no engines."""
    return expr(f"coalesce(try_divide({critical_or_severe_col}, {total_col}), 0D)")


def life_elapsed_pct(last_cycle: str, max_cycle: str) -> Column:
    """Return the last observed cycle as a percentage of ``max_cycle``, or 0 if ``max_cycle`` is 0 or null."""
    return expr(f"if({max_cycle} != 0, {last_cycle} / {max_cycle} * 100, 0D)")


def _cycles_to_critical() -> Column:
    """Estimate the cycles remaining until the health index is critical.

    This is a heuristic, not a fitted model: it assumes the recent mean health index accumulated over twenty cycles.
    """
    headroom = f"{bands.CRITICAL_HEALTH}D - _peak_health"
    cycles = f"floor(try_divide({headroom}, _recent_health / {RECENT_CYCLES}))"
    return expr(f"if(_recent_health > 0 AND {headroom} > 0, {cycles}, NULL)")


MEASURES = {
    "total_engines": _Measure(
        lambda: expr("coalesce(_engines, 0)"), (_GroupAggregates.engines,)
    ),
    "avg_rul": _Measure(lambda: col("_mean_rul")),
    "critical_engines": _Measure(
        lambda: expr("coalesce(_critical, 0)"), (_GroupAggregates.in_any_stage,)
    ),
    "fleet_health_score": _Measure(lambda: col("_mean_health")),
    "engines_at_risk": _Measure(
        lambda: expr("coalesce(_at_risk, 0)"), (_GroupAggregates.at_any_health,)
    ),
    "fleet_risk_pct": _Measure(
        lambda: risk_share("_endangered", "_engines"),
        (_GroupAggregates.in_any_stage, _GroupAggregates.engines),
    ),
    "degradation_rate_10cy": _Measure(
        lambda: expr("_current_health - _previous_health"),
        (_GroupAggregates.late_health,),
    ),
    "cycles_to_critical": _Measure(
        _cycles_to_critical, (_GroupAggregates.late_health,)
    ),
    "cycles_to_critical_text": _Measure(
        lambda: coalesce(_cycles_to_critical().cast("string"), lit("N/A")),
        (_GroupAggregates.late_health,),
    ),
    "stage_color": _Measure(lambda: bands.stage_color(col("_greatest_stage"))),
    "rul_vs_fleet_avg": _Measure(
        lambda: expr("_longest_life - _fleet_life"),
        (_GroupAggregates.engines, _GroupAggregates.whole_fleet),
    ),
    "life_elapsed_pct": _Measure(
        lambda: life_elapsed_pct("_last_cycle", "_max_cycle"),
        (_GroupAggregates.engines,),
    ),
}


def compute_measures(
    model: StarModel,
    measures: Sequence[str] = tuple(MEASURES),
    selection: Selection = NO_FILTERS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the requested ``MEASURES`` for each group with selected readings, or as one row if ``by`` is empty.

    ``by`` may include columns from the fact and summary tables. Only the required aggregates are computed.
    """
    unknown = set(measures) - MEASURES.keys()
    if unknown:
        raise ValueError(f"Unknown measures: {', '.join(sorted(unknown))}")
    aggregates = _GroupAggregates(model, selection, by)
    result = aggregates.selected()
    for aggregate_fn in dict.fromkeys(
        dependency for name in measures for dependency in MEASURES[name].needs
    ):
        result = aggregates.attach(result, aggregate_fn(aggregates))
    return result.select(
        *by, *(MEASURES[name].formula().alias(name) for name in measures)
    )
