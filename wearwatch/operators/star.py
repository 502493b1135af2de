"""The dashboard's star schema: readings and sensor trends, each joined many-to-one to the engine summary."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from wearwatch.functions.frames import create_local_df
from wearwatch.functions.skew import EngineLookup, join_engines
from wearwatch.schema import ENGINE_SUMMARY, TREND_MART

Filters = Mapping[str, Column | Collection]


@dataclass(frozen=True)
class Selection:
    """Dashboard slicer state, mapping each filtered column to its allowed values or a predicate.

    ``summary`` filters select engines and propagate to every table. ``fact`` filters apply only to the fact table.
    """

    summary: Filters = field(default_factory=dict)
    fact: Filters = field(default_factory=dict)

    def fact_condition(self, *ignored_columns: str) -> Column:
        """Build the fact table's filter condition, skipping any filters on ``ignored_columns``."""
        return _build_filter_condition(
            {
                name: rule
                for name, rule in self.fact.items()
                if name not in ignored_columns
            }
        )


NO_FILTERS = Selection()


@dataclass(frozen=True)
class StarModel:
    """The fact, engine summary and sensor trend tables of the star schema."""

    fact: DataFrame
    summary: DataFrame
    trends: DataFrame

    @classmethod
    def of(cls, fact: DataFrame, summary: DataFrame | None = None) -> StarModel:
        """Build the model, deriving trends from the fact table. ``summary`` defaults to an empty DataFrame."""
        if summary is None:
            summary = create_local_df(fact.sparkSession, [], ENGINE_SUMMARY)
        return cls(
            fact,
            summary,
            fact.select(*(name for name in TREND_MART.names if name in fact.columns)),
        )

    def chosen_engines(self, selection: Selection) -> DataFrame:
        """Return the summary rows that match the selection."""
        return self.summary.filter(_build_filter_condition(selection.summary))

    def of_chosen_engines(self, df: DataFrame, selection: Selection) -> DataFrame:
        """Filter any DataFrame with an ``engine_id`` column, such as the anomaly log, to the selected engines."""
        if not selection.summary:
            return df
        return join_engines(
            df, self.chosen_engines(selection).select("engine_id"), "left_semi"
        ).select(*df.columns)

    def sliced(self, selection: Selection) -> StarModel:
        """Apply a selection. Any summary filter also drops readings that have no matching summary row."""
        summary, fact, trends = (
            self.chosen_engines(selection),
            self.fact.filter(selection.fact_condition()),
            self.trends,
        )
        if selection.summary:
            lookup = EngineLookup(summary.select("engine_id"))
            fact, trends = (
                lookup.join(df, "left_semi").select(*df.columns)
                for df in (fact, trends)
            )
        return StarModel(fact, summary, trends)

    def scoped_to(self, primary_regime: str) -> StarModel:
        """Restrict the model to engines with this primary regime. Later selections and measures cannot undo this."""
        return self.sliced(Selection(summary={"primary_regime": [primary_regime]}))

    def related(self, readings: DataFrame) -> DataFrame:
        """Left join fact or trend rows to the engine summary, flagging matches with ``has_summary``."""
        engines = self.summary.selectExpr("true AS has_summary", "*")
        return join_engines(readings, engines, "left").fillna({"has_summary": False})

    def listing(self) -> DataFrame:
        """List the rows of all three tables by key, to show which remain after filtering."""
        reading_columns = ["engine_id", "cycle", "rul_capped"]
        return (
            self.fact.selectExpr("'fact' AS table_name", *reading_columns)
            .union(self.trends.selectExpr("'trends'", *reading_columns))
            .union(self.summary.selectExpr("'summary'", "engine_id", "NULL", "NULL"))
        )


def _build_filter_condition(filters: Filters) -> Column:
    condition = lit(True)
    for name, rule in filters.items():
        if isinstance(rule, str):
            raise TypeError(
                f"The filter on {name} must be a collection of values or a condition, not text"
            )
        condition &= rule if isinstance(rule, Column) else col(name).isin(list(rule))
    return condition
