WITH audited AS (
    SELECT 'fact_readings' AS table_name, * FROM fact_readings
    UNION ALL BY NAME SELECT 'fact_updates' AS table_name, * FROM fact_updates
)
FROM (SELECT unnest(['fact_readings', 'fact_updates']) AS table_name)
LEFT JOIN (
    SELECT table_name, count(*) - count(COLUMNS('^(engine_id|cycle|rul|health_index|sensor_02)$')) AS 'null_\1'
    FROM audited GROUP BY table_name
) USING (table_name)
