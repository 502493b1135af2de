WITH labels AS (
    SELECT 'health_stage' AS column_name, health_stage AS label, reading_id FROM fact_readings
    UNION ALL SELECT 'op_regime', op_regime, reading_id FROM fact_readings
    UNION ALL SELECT 'health_stage', nullif(stage_filter, 'ALL'), NULL FROM ({{steps/stage_filters}})
)
SELECT column_name, label, count(reading_id) AS readings,
       coalesce(readings / nullif(sum(readings) OVER (PARTITION BY column_name), 0), 0) AS share
FROM labels WHERE label IS NOT NULL GROUP BY column_name, label
