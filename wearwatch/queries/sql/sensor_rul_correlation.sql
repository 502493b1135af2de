WITH pairs AS (FROM ({{steps/fact_cells}}) WHERE value IS NOT NULL AND rul_capped IS NOT NULL)
SELECT sensor, count(value) AS pair_count,
       if(min(value) < max(value) AND min(rul_capped) < max(rul_capped), corr(value, rul_capped), NULL) AS pearson_r,
       row_number() OVER (ORDER BY abs(pearson_r) DESC NULLS LAST, sensor) AS strength_rank
FROM ({{steps/fact_sensors}}) LEFT JOIN pairs USING (sensor) GROUP BY sensor
