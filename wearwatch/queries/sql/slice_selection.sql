WITH engines AS (SELECT engine_id FROM engine_summary WHERE failure_stage IN ('Critical', 'Moderate'))
SELECT 'trends' AS table_name, engine_id, cycle, rul_capped FROM fact_readings JOIN engines USING (engine_id)
UNION ALL
SELECT 'fact', engine_id, cycle, rul_capped FROM fact_readings JOIN engines USING (engine_id)
WHERE health_stage IN ('Critical', 'Severe') AND op_regime IN ('mid_lo', 'mid_hi')
UNION ALL
SELECT 'summary', engine_id, NULL, NULL FROM engines
