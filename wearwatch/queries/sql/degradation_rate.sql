SELECT engine_id, cycle, health_index, lag(health_index, 10) OVER series AS health_10_cycles_ago,
       round(health_index - health_10_cycles_ago, 4) AS degradation_rate_10cy, rul_capped
FROM fact_readings WHERE cycle > 10 WINDOW series AS (PARTITION BY engine_id ORDER BY cycle)
