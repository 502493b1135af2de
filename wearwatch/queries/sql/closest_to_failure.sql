SELECT *, row_number() OVER (ORDER BY current_rul NULLS FIRST, engine_id) AS list_position
FROM (
    SELECT engine_id, max(cycle) AS last_cycle, min(rul_capped) AS current_rul, max(health_index) AS peak_health_index
    FROM fact_readings GROUP BY ALL
) JOIN (SELECT engine_id, failure_stage FROM engine_summary) USING (engine_id)
QUALIFY list_position <= 10
