WITH training AS (SELECT *, line_id AS row_id FROM ({{validate_staged_rows}}) WHERE split = 'train'),
{{steps/master}},
fact_readings AS (SELECT DISTINCT ON (engine_id, cycle) * FROM master ORDER BY row_id),
logged AS (
    SELECT engine_id, count(*) FILTER (health_rise > 0.10) + count(*) FILTER (rul_capped < 25) AS anomaly_count
    FROM ({{steps/rises}}) GROUP BY engine_id
)
SELECT engine_id, total_rul::DOUBLE AS life_cycles, final_health, failure_stage, primary_regime, anomaly_count,
       {{steps/priority}}
FROM (SELECT *, final_health AS health FROM ({{steps/summary}})) JOIN logged USING (engine_id)
