WITH last_stages AS (
    SELECT DISTINCT ON (engine_id, life_pct_bucket) round(cycle_pct * 20) / 20 AS life_pct_bucket, health_stage
    FROM fact_readings WHERE cycle_pct IS NOT NULL ORDER BY cycle DESC
)
SELECT life_pct_bucket, health_stage, count(*) AS engine_count,
       100 * engine_count / sum(engine_count) OVER (PARTITION BY life_pct_bucket) AS engine_pct
FROM last_stages GROUP BY life_pct_bucket, health_stage
