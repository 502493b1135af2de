SELECT engine_id, total_rul, final_health, failure_stage,
       row_number() OVER (ORDER BY final_health DESC NULLS LAST, engine_id) AS list_position
FROM engine_summary WHERE engine_id IN (SELECT engine_id FROM fact_readings WHERE rul_capped < 50)
