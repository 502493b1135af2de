WITH lines AS (
    SELECT engine_id, last_cycle, count(health) AS point_count,
           if(point_count >= 5, regr_slope(health, cycle - last_cycle), NULL) AS rise,
           if(point_count >= 5, regr_intercept(health, cycle - last_cycle), NULL) AS fitted_health
    FROM (
        SELECT *, max(cycle) OVER (PARTITION BY engine_id) AS last_cycle,
               if(cycle >= last_cycle - 20 AND health_index BETWEEN 0 AND 1, health_index, NULL) AS health
        FROM fact_readings
    ) GROUP BY engine_id, last_cycle
)
SELECT engine_id, last_cycle, point_count, if(abs(rise) < 1e-9, 0, rise) AS slope, fitted_health,
       CASE WHEN fitted_health >= 0.75 - 1e-9 THEN 0 WHEN slope > 0 THEN (0.75 - fitted_health) / slope
       END AS cycles_to_threshold
FROM lines
