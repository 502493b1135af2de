SELECT engine_id, cycle AS gap_after_cycle, lead(cycle) OVER series AS gap_before_cycle,
       gap_before_cycle - cycle AS missing_cycles
FROM fact_readings WINDOW series AS (PARTITION BY engine_id ORDER BY cycle) QUALIFY missing_cycles > 1
