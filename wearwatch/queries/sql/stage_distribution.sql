SELECT health_stage, count(*) AS row_count,
       round(100 * row_count / (SELECT count(*) FROM fact_readings), 1) AS pct_of_total,
       round(avg(rul_capped), 1) AS avg_rul
FROM fact_readings GROUP BY health_stage
