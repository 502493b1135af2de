WITH readings AS ({{steps/valid_train}}), cells AS ({{steps/cells}})
SELECT *, (sum(below_count + above_count) OVER ())::BIGINT AS total_clipped
FROM (
    SELECT sensor, q1, q3, lower_fence, upper_fence,
           count(*) FILTER (value < lower_fence) AS below_count, count(*) FILTER (value > upper_fence) AS above_count
    FROM ({{steps/fact_sensors}}) LEFT JOIN cells USING (sensor) LEFT JOIN ({{steps/fences}}) USING (sensor)
    GROUP BY ALL
)
