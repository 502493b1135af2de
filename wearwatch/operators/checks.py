"""Data quality checks. Except for the null audit, each returns its violations and is empty for valid data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, desc, expr, lag, lit

from wearwatch.operators.cleaning import build_engine_series
from wearwatch.runtime.sizing import is_small
from wearwatch.schema import KEYS

AUDITED_COLUMNS = ("engine_id", "cycle", "rul", "health_index", "sensor_02")


def key_violations(
    stored: DataFrame, waiting: DataFrame | None = None, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Find null or duplicate keys across the existing rows in ``stored`` and any incoming rows in ``waiting``."""
    keys_df = stored.select(*keys, lit(True).alias("is_stored"))
    if waiting is not None:
        keys_df = keys_df.union(waiting.select(*keys, lit(False)))
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    violations_df = (
        keys_df.groupBy(*keys)
        .agg(
            count("*").alias("duplicate_count"),
            count_if("is_stored").alias("stored_count"),
        )
        .filter(f"duplicate_count > 1 OR {has_null_key}")
        .withColumn("violation", expr(f"if({has_null_key}, 'null_key', 'duplicate')"))
    )
    return _sort_findings(violations_df, desc("duplicate_count"), *keys)


def require_unique_keys(df: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise ``ValueError`` if any key is null or duplicated."""
    top_violation = key_violations(df, keys=keys).first()
    if top_violation:
        example = ", ".join(f"{key}={top_violation[key]}" for key in keys)
        raise ValueError(f"{table_name} has null or repeated keys, such as {example}")


def cycle_gaps(fact: DataFrame) -> DataFrame:
    """Find consecutive readings of an engine that are more than one cycle apart.

    ``missing_cycles`` is the difference between the two cycles, which is one more than the number actually missing.
    """
    lagged_series = build_engine_series(fact.select(*KEYS)).look_back(
        1, lambda w: {"previous": lag("cycle").over(w)}
    )
    gaps_df = lagged_series.rows.selectExpr(
        "engine_id",
        "previous AS gap_after_cycle",
        "cycle AS gap_before_cycle",
        "cycle - previous AS missing_cycles",
    )
    return _sort_findings(
        gaps_df.filter("missing_cycles > 1"), "engine_id", "gap_after_cycle"
    )


def null_audit(
    readings: DataFrame, columns: Sequence[str] = AUDITED_COLUMNS
) -> DataFrame:
    """Return a single row of null counts per column. The counts are null if the input is empty."""
    return readings.selectExpr(
        *(f"sum(int({name} IS NULL)) AS null_{name}" for name in columns)
    )


def rising_rul(fact: DataFrame) -> DataFrame:
    """Find readings whose RUL increased from the engine's previous reading."""
    series = build_engine_series(fact.select(*KEYS, "rul"))
    lagged_df = series.look_back(1, lambda w: {"prev_rul": lag("rul").over(w)}).rows
    violations_df = lagged_df.filter("rul > prev_rul").selectExpr(
        *KEYS, "prev_rul", "rul", "prev_rul - rul AS rul_delta"
    )
    return _sort_findings(violations_df, *KEYS)


def health_out_of_range(fact: DataFrame) -> DataFrame:
    """Find readings whose health index is outside [0, 1]."""
    return _sort_findings(
        fact.filter("health_index < 0 OR health_index > 1").select(
            *KEYS, "health_index"
        ),
        *KEYS,
    )


def find_summary_mismatches(fact: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Reconcile the fact and summary tables, returning engines missing from either or with mismatched last cycles."""
    actual_df = fact.groupBy("engine_id").agg(
        count("*").alias("readings"), F.max("cycle").alias("last_cycle")
    )
    expected_df = summary_df.selectExpr("engine_id", "max_cycle", "true AS has_summary")
    finding_expr = """CASE
        WHEN has_summary IS NULL THEN 'no_summary'
        WHEN readings IS NULL THEN 'no_readings'
        WHEN max_cycle IS NULL THEN 'no_max_cycle'
        WHEN max_cycle < last_cycle THEN 'summary_behind'
        WHEN max_cycle > last_cycle THEN 'summary_ahead'
    END"""
    return (
        actual_df.join(expected_df, "engine_id", "full")
        .selectExpr(
            "engine_id",
            f"{finding_expr} AS finding",
            "coalesce(readings, 0) AS readings",
            "last_cycle",
            "max_cycle",
        )
        .filter("finding IS NOT NULL")
    )


def _sort_findings(findings_df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort findings. Large inputs are shuffled first so the sort's sampling pass does not recompute the check."""
    return (
        findings_df if is_small(findings_df) else findings_df.hint("rebalance")
    ).orderBy(*order)
