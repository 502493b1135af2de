WITH readings AS ({{steps/valid_train}}),
spread AS (
    SELECT sensor, avg(value) AS mean_val, stddev_samp(if(isfinite(value), value, NULL)) AS std_val
    FROM ({{steps/filled}}) GROUP BY sensor HAVING count(value) > 1 AND bool_and(isfinite(value))
)
SELECT sensor, mean_val, std_val, std_val / (abs(mean_val) + 1e-9) AS variation,
       CASE WHEN {{steps/is_listed}} THEN 'listed' WHEN variation < 0.001 THEN 'low_variation' END AS reason,
       reason IS NOT NULL AS dropped
FROM (SELECT printf('sensor_%02d', range) AS sensor FROM range(1, 22)) LEFT JOIN spread USING (sensor)
