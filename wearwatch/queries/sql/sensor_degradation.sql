SELECT round(cycle_pct * 20) / 20 AS life_pct_bucket,
       round(avg(COLUMNS('^sensor_(02|03|04|07|11|12|15)$')), 3) AS 'avg_\0',
       round(avg(health_index), 3) AS avg_health_index, count(DISTINCT engine_id) AS engine_count
FROM fact_readings GROUP BY ALL
