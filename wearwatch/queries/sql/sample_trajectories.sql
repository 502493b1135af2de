SELECT engine_id, cycle, cycle_pct, health_index FROM fact_readings
QUALIFY dense_rank() OVER (ORDER BY engine_id) <= 10
