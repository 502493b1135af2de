"""Fleet thresholds and labels for remaining useful life (RUL) and the health index."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get, lit, when

from wearwatch.functions.rounding import round_half_away

# RUL above this many cycles cannot be detected from sensor readings.
RUL_CAP = 125

# Health stages, worst first, and the exclusive RUL upper bounds of the first three.
# "Early" covers the remaining range up to the cap.
STAGES = ("Critical", "Severe", "Moderate", "Early", "Healthy")
CRITICAL_RUL = 25
SEVERE_RUL = 50
MODERATE_RUL = 100

# Display colour for each stage, with a fallback for unknown stages.
STAGE_COLORS = {
    "Critical": "#ef4444",
    "Severe": "#f97316",
    "Moderate": "#f59e0b",
    "Early": "#84cc16",
    "Healthy": "#22c55e",
}
UNKNOWN_STAGE_COLOR = "#94a3b8"

# Health index thresholds: at risk, the chart alert line, and critical.
AT_RISK_HEALTH = 0.50
ALERT_LINE_HEALTH = 0.60
CRITICAL_HEALTH = 0.75

# Alert levels and their exclusive health index upper bounds. Anything else is "Critical".
ALERT_LEVELS = {"Healthy": 0.30, "Degrading": 0.55, "Alert": CRITICAL_HEALTH}

# Maintenance windows, most urgent first, and their exclusive health index lower bounds.
MAINTENANCE_WINDOWS = {
    "Immediate": 0.80,
    "Within 50 cycles": 0.60,
    "Within 100 cycles": 0.40,
}
ROUTINE_WINDOW = "Scheduled"

# Number of steps used to bucket normalised life for charts.
LIFE_STEPS = 20
LIFE_BUCKET = f"{round_half_away(f'cycle_pct * {LIFE_STEPS}')} / {LIFE_STEPS}"


def case_when(cases: Iterable[tuple[Column, object]], otherwise: object) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching condition."""
    (condition, value), *remaining_cases = cases
    case_expr = when(condition, value)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)


def stage_index(rul: Column, cap: int = RUL_CAP) -> Column:
    """Map RUL to its index in ``STAGES``, or to null if RUL is null."""
    if cap <= MODERATE_RUL:
        raise ValueError(
            f"The cap on remaining life must exceed {MODERATE_RUL} cycles, not be {cap}"
        )
    thresholds = (CRITICAL_RUL, SEVERE_RUL, MODERATE_RUL, cap)
    cases = [(rul < threshold, index) for index, threshold in enumerate(thresholds)]
    return case_when([*cases, (rul >= cap, len(thresholds))], None)


def stage_name(index: Column) -> Column:
    """Return the stage name at ``index`` in ``STAGES``."""
    return get(lit(list(STAGES)), index)


def alert_level(health_col: str) -> str:
    """Return SQL that maps a health index to its alert level. Null is treated as "Critical"."""
    cases = " ".join(
        f"WHEN {health_col} < {threshold}D THEN '{level}'"
        for level, threshold in ALERT_LEVELS.items()
    )
    return f"CASE {cases} ELSE 'Critical' END"


def maintenance_priority(health_col: str) -> dict[str, str]:
    """Return SQL expressions for ``priority_rank`` (1 is the most urgent) and ``maintenance_window``."""

    def build_case_sql(*results: str) -> str:
        bands = zip(MAINTENANCE_WINDOWS.values(), results[:-1], strict=True)
        cases = " ".join(
            f"WHEN {health_col} > {threshold}D THEN {result}"
            for threshold, result in bands
        )
        return f"CASE {cases} ELSE {results[-1]} END"

    windows = [*MAINTENANCE_WINDOWS, ROUTINE_WINDOW]
    return {
        "priority_rank": build_case_sql(
            *(f"{rank}L" for rank in range(1, len(windows) + 1))
        ),
        "maintenance_window": build_case_sql(*(f"'{window}'" for window in windows)),
    }


def with_priority(df: DataFrame, health_col: str) -> DataFrame:
    """Add the ``maintenance_priority`` columns derived from a health index column."""
    return df.withColumns(
        {name: expr(sql) for name, sql in maintenance_priority(health_col).items()}
    )


def stage_color(stage: Column) -> Column:
    """Return the display colour of a stage."""
    return case_when(
        [(stage == name, color) for name, color in STAGE_COLORS.items()],
        UNKNOWN_STAGE_COLOR,
    )


def life_bucket() -> Column:
    """Return ``life_pct_bucket``: a reading's ``cycle_pct`` rounded to the nearest step of normalised life."""
    return expr(LIFE_BUCKET).alias("life_pct_bucket")
