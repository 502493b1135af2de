SELECT op_regime, count(DISTINCT engine_id) AS engine_count,
       round(avg(rul_capped), 1) AS avg_rul, round(avg(health_index), 3) AS avg_health,
       round(min(rul_capped), 1) AS min_rul, round(max(rul_capped), 1) AS max_rul,
       count(*) AS total_readings, count(*) FILTER (health_stage = 'Critical') AS critical_readings
FROM fact_readings GROUP BY ALL
