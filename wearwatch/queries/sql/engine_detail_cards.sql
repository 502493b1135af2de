WITH engines AS (
    SELECT engine_id, avg(rul_capped) AS avg_rul, max(health_index) AS peak, max(health_stage) AS greatest_stage,
           avg(health_index) FILTER (cycle >= last_cycle - 20) AS recent
    FROM (SELECT *, max(cycle) OVER (PARTITION BY engine_id) AS last_cycle FROM fact_readings) GROUP BY engine_id
)
SELECT engine_id, avg_rul,
       if(recent > 0 AND peak < 0.75, floor((0.75 - peak) / (recent / 20)), NULL)::BIGINT AS cycles_to_critical,
       coalesce(cycles_to_critical::VARCHAR, 'N/A') AS cycles_to_critical_text,
       {{steps/stage_color}} AS stage_color
FROM engines
