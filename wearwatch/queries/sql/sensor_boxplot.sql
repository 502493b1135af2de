SELECT sensor, health_stage, count(*) AS value_count, min(value) AS min_val, quantile_cont(value, 0.25) AS q1,
       median(value) AS median_val, quantile_cont(value, 0.75) AS q3, max(value) AS max_val
FROM ({{steps/fact_cells}}) WHERE value IS NOT NULL GROUP BY ALL
