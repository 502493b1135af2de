SELECT round(cycle_pct * 20) / 20 AS life_pct_bucket, count(*) AS readings, avg(health_index) AS fleet_health_score
FROM fact_readings GROUP BY ALL
