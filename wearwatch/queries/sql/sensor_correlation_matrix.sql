WITH sensors AS ({{steps/fact_sensors}}), cells AS (FROM ({{steps/fact_cells}}) WHERE value IS NOT NULL),
pairs AS (
    SELECT a.sensor AS sensor_a, b.sensor AS sensor_b, count(*) AS pairs,
           if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS pearson_r
    FROM cells AS a JOIN cells AS b ON a.reading_id = b.reading_id AND a.sensor < b.sensor GROUP BY ALL
)
SELECT sensor_a, sensor_b, coalesce(pairs, 0) AS pair_count, pearson_r
FROM (FROM sensors AS a(sensor_a) JOIN sensors AS b(sensor_b) ON sensor_a < sensor_b)
LEFT JOIN pairs USING (sensor_a, sensor_b)
