WITH sides AS (
    SELECT false AS is_new, health_stage, COLUMNS('^sensor_') FROM fact_readings
    UNION ALL SELECT true, health_stage, COLUMNS('^sensor_') FROM ({{steps/winners}})
),
shares AS (
    SELECT *,
           count(*) FILTER (is_new) OVER so_far / nullif(count(*) FILTER (is_new) OVER whole, 0) AS new_share,
           count(*) FILTER (NOT is_new) OVER so_far / nullif(count(*) FILTER (NOT is_new) OVER whole, 0) AS old_share,
           min(value) FILTER (NOT is_new) OVER whole AS lowest,
           max(value) FILTER (NOT is_new) OVER whole AS highest
    FROM (UNPIVOT sides ON COLUMNS('^sensor_') INTO NAME sensor VALUE value)
    WINDOW whole AS (PARTITION BY sensor, health_stage), so_far AS (PARTITION BY sensor, health_stage ORDER BY value)
),
cells AS (
    SELECT column_name AS sensor, unnest(['Critical', 'Severe', 'Moderate', 'Early', 'Healthy']) AS health_stage
    FROM (DESCRIBE fact_readings) WHERE column_name LIKE 'sensor%'
)
SELECT sensor, health_stage,
       count(*) FILTER (NOT is_new) AS stored_count, count(*) FILTER (is_new) AS new_count,
       avg(value) FILTER (NOT is_new) AS stored_mean, avg(value) FILTER (is_new) AS new_mean,
       max(abs(old_share - new_share)) AS ks_distance,
       if(ks_distance IS NULL, NULL, count(*) FILTER (value NOT BETWEEN lowest AND highest)) AS outside_count
FROM cells LEFT JOIN shares USING (sensor, health_stage) GROUP BY sensor, health_stage
