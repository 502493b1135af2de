"""The store's six analytical views, as DataFrame functions and as SQL for the catalog.

A catalog view persists as its underlying data changes, so its SQL must not depend on data statistics. The two views
that use ordered windows therefore partition them into fixed-size blocks. Their DataFrame equivalents check for hot
keys first and can use a simpler plan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lag

from wearwatch.functions import bands
from wearwatch.functions.rounding import round_half_away
from wearwatch.functions.series import nulls_last, add_row_numbers
from wearwatch.operators.cleaning import build_engine_series
from wearwatch.schema import KEYS

# Sensors profiled over engine life in the sensor degradation view.
PROFILED_SENSORS = (
    "sensor_02",
    "sensor_03",
    "sensor_04",
    "sensor_07",
    "sensor_11",
    "sensor_12",
    "sensor_15",
)

# Lag offset, in readings, for the degradation rate.
RATE_SPAN = 10

_BLOCK_CYCLES = 1 << 14
_BLOCK_ENGINES = 1 << 16
_HEALTH_CELLS = 1 << 12

_FLEET_KPIS = f"""
    SELECT count(engine_id) AS total_engines,
           {round_half_away("avg(total_rul)", 1)} AS avg_engine_life_cycles,
           {round_half_away("min(total_rul)", 1)} AS shortest_life,
           {round_half_away("max(total_rul)", 1)} AS longest_life,
           sum(int(failure_stage <=> 'Critical')) AS engines_critical,
           sum(int(failure_stage <=> 'Severe')) AS engines_severe,
           {round_half_away("avg(mean_health)", 3)} AS avg_fleet_health,
           {round_half_away("avg(final_health)", 3)} AS avg_health_at_failure
    FROM {{summary}}
"""

_HEALTH_TRAJECTORY = f"""
    SELECT engine_id, cycle, cycle_pct, rul_capped, health_index, health_stage, op_regime,
           {bands.alert_level("health_index")} AS alert_level
    FROM {{fact}} ORDER BY engine_id, cycle
"""

_REGIME_ANALYSIS = f"""
    SELECT op_regime,
           count(DISTINCT engine_id) AS engine_count,
           {round_half_away("avg(rul_capped)", 1)} AS avg_rul,
           {round_half_away("avg(health_index)", 3)} AS avg_health,
           {round_half_away("min(rul_capped)", 1)} AS min_rul,
           {round_half_away("max(rul_capped)", 1)} AS max_rul,
           count(*) AS total_readings,
           count_if(health_stage = 'Critical') AS critical_readings
    FROM {{fact}} GROUP BY op_regime ORDER BY avg_rul, op_regime
"""

_PRIORITY_EXPR = bands.maintenance_priority("final_health")
_PRIORITIES = f"""
    SELECT engine_id, total_rul AS life_cycles, final_health, failure_stage, primary_regime,
           coalesce(events, 0) AS anomaly_count, {_PRIORITY_EXPR["priority_rank"]} AS priority_rank,
           {_PRIORITY_EXPR["maintenance_window"]} AS maintenance_window
    FROM {{summary}} LEFT JOIN (SELECT engine_id, count(*) AS events FROM {{log}} GROUP BY engine_id) USING (engine_id)
"""

# Global position = engines in preceding cells + engines in preceding pieces of the cell + row number in the piece.
# A cell is one of a fixed number of health buckets; a piece is a block of engine IDs with the same health value.
_MAINTENANCE_QUEUE = f"""
    WITH pieces AS (
        SELECT final_health AS health, engine_id DIV {_BLOCK_ENGINES} AS block, count(*) AS engines,
               named_struct(
                   'rank', -{_PRIORITY_EXPR["priority_rank"]},
                   'unknown', final_health IS NULL,
                   'step', floor(-least(greatest(final_health, -1), 2) * {_HEALTH_CELLS})
               ) AS cell
        FROM {{summary}} GROUP BY final_health, block
    ),
    cells AS (
        SELECT cell, sum(sum(engines)) OVER (ORDER BY cell) - sum(engines) AS ahead FROM pieces GROUP BY cell
    ),
    starts AS (
        SELECT health, block,
               ahead + sum(engines) OVER (PARTITION BY cell ORDER BY health DESC, block) - engines AS ahead
        FROM pieces JOIN cells USING (cell)
    )
    SELECT listed.*, ahead + row_number() OVER (PARTITION BY ahead ORDER BY engine_id) AS list_position
    FROM ({_PRIORITIES}) AS listed
    JOIN starts ON final_health <=> health AND engine_id DIV {_BLOCK_ENGINES} = block
    ORDER BY list_position
"""

_RATE_EXPR = f"{round_half_away('health_index - health_10_cycles_ago', 4)} AS degradation_rate_10cy"

# Pad each block of cycles with the last RATE_SPAN readings of each of the previous RATE_SPAN blocks, so the lag can
# cross block boundaries. One previous block is not enough, since a block may contain only one reading.
_DEGRADATION_RATE = f"""
    WITH kept AS (
        SELECT engine_id, cycle DIV {_BLOCK_CYCLES} AS block, cycle, health_index, rul_capped
        FROM {{fact}} WHERE cycle > {RATE_SPAN}
    ),
    tails AS (
        SELECT engine_id, block, collect_list(struct(cycle, health_index)) AS tail
        FROM (SELECT *, row_number() OVER (PARTITION BY engine_id, block ORDER BY cycle DESC) AS age FROM kept)
        WHERE age <= {RATE_SPAN} GROUP BY engine_id, block
    ),
    lent AS (
        SELECT engine_id, block, flatten(collect_list(tail) OVER earlier) AS readings FROM tails
        WINDOW earlier AS (PARTITION BY engine_id ORDER BY block ROWS BETWEEN {RATE_SPAN} PRECEDING AND 1 PRECEDING)
    ),
    compared AS (
        SELECT *, lag(health_index, {RATE_SPAN}) OVER in_block AS health_10_cycles_ago
        FROM (
            SELECT *, true AS own FROM kept
            UNION ALL SELECT engine_id, block, inline(readings), NULL, false FROM lent
        )
        WINDOW in_block AS (PARTITION BY engine_id, block ORDER BY cycle)
    )
    SELECT engine_id, cycle, health_index, health_10_cycles_ago, {_RATE_EXPR}, rul_capped
    FROM compared WHERE own ORDER BY engine_id, cycle
"""


def build_view_queries(fact_table: str, summary: str, log: str) -> dict[str, str]:
    """Return the SQL query for each view, using the given table names."""
    templates = {
        "fleet_kpis": _FLEET_KPIS,
        "health_trajectory": _HEALTH_TRAJECTORY,
        "sensor_degradation": _sensor_degradation_sql(PROFILED_SENSORS),
        "regime_analysis": _REGIME_ANALYSIS,
        "maintenance_queue": _MAINTENANCE_QUEUE,
        "degradation_rate": _DEGRADATION_RATE,
    }
    return {
        name: template.format(fact=fact_table, summary=summary, log=log)
        for name, template in templates.items()
    }


def fleet_kpis(summary: DataFrame) -> DataFrame:
    """Return the fleet KPIs as a single row. Engines are weighted equally, regardless of lifespan."""
    return summary.sparkSession.sql(_FLEET_KPIS, summary=summary)


def health_trajectory(fact: DataFrame) -> DataFrame:
    """Return each engine's health index in cycle order, with an alert level per reading."""
    return fact.sparkSession.sql(_HEALTH_TRAJECTORY, fact=fact)


def sensor_degradation(
    fact: DataFrame, sensors: Sequence[str] = PROFILED_SENSORS
) -> DataFrame:
    """Average the given sensors and the health index per bucket of normalized engine life."""
    return fact.sparkSession.sql(_sensor_degradation_sql(sensors), fact=fact)


def _sensor_degradation_sql(sensors: Sequence[str]) -> str:
    avg_exprs = ", ".join(
        f"{round_half_away(f'avg({name})', 3)} AS avg_{name}"
        for name in (*sensors, "health_index")
    )
    return f"""
        SELECT {bands.LIFE_BUCKET} AS life_pct_bucket, {avg_exprs}, count(DISTINCT engine_id) AS engine_count
        FROM {{fact}} GROUP BY life_pct_bucket ORDER BY life_pct_bucket
    """


def regime_analysis(fact: DataFrame) -> DataFrame:
    """Aggregate readings by operating regime, lowest mean RUL first. Engines count in every regime they ran in."""
    return fact.sparkSession.sql(_REGIME_ANALYSIS, fact=fact)


def maintenance_priorities(summary: DataFrame, log: DataFrame) -> DataFrame:
    """Assign each engine a priority and maintenance window based on final health, and add its anomaly count."""
    return summary.sparkSession.sql(_PRIORITIES, summary=summary, log=log)


def maintenance_queue(
    summary: DataFrame, log: DataFrame, urgent_first: bool = False
) -> DataFrame:
    """Return the sorted maintenance priorities, numbered by ``list_position``.

    The least urgent maintenance window sorts first unless ``urgent_first`` is set. Within each maintenance window,
    engines are sorted by final health, worst first.
    """
    rank = col("priority_rank")
    sort_keys = [
        rank if urgent_first else -rank,
        *nulls_last(-col("final_health")),
        "engine_id",
    ]
    return add_row_numbers(
        maintenance_priorities(summary, log), sort_keys, "list_position"
    ).orderBy(*sort_keys)


def degradation_rate(fact: DataFrame, lag_includes_run_in: bool = False) -> DataFrame:
    """Compute the change in health index over the previous ten readings, for each reading after cycle ten.

    The first ten cycles (the run-in period) are also excluded from the lag unless ``lag_includes_run_in`` is set.
    Each engine's rows are returned in cycle order.
    """
    after_run_in = col("cycle") > RATE_SPAN
    readings = fact.select(*KEYS, "health_index", "rul_capped")
    lagged_series = build_engine_series(
        readings if lag_includes_run_in else readings.filter(after_run_in)
    ).look_back(
        RATE_SPAN,
        lambda w: {"health_10_cycles_ago": lag("health_index", RATE_SPAN).over(w)},
        in_order=True,
    )
    lagged_df = lagged_series.rows.filter(after_run_in)
    return lagged_df.selectExpr(
        *KEYS, "health_index", "health_10_cycles_ago", _RATE_EXPR, "rul_capped"
    )
