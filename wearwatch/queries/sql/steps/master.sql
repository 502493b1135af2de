-- From the valid rows in `training` to their `scale`, their `cleaned` cells and the scored `master`.
readings AS (FROM training),
cells AS ({{steps/filled}}),
kept AS (
    SELECT sensor FROM cells WHERE NOT {{steps/is_listed}} GROUP BY sensor
    HAVING (bool_and(isfinite(value))
            AND stddev_samp(if(isfinite(value), value, NULL)) / (abs(avg(value)) + 1e-9) < 0.001) IS NOT TRUE
),
cleaned AS (
    SELECT * REPLACE ({{steps/clamped}} AS value), median(value) OVER (PARTITION BY sensor) AS median_value
    FROM cells JOIN kept USING (sensor) LEFT JOIN ({{steps/fences}}) USING (sensor)
),
scale AS (
    SELECT sensor, median_value, lower_fence, upper_fence,
           min(value) FILTER (isfinite(value)) AS low, max(value) FILTER (isfinite(value)) AS high
    FROM cleaned GROUP BY ALL
),
scores AS (
    SELECT row_id, round_even(avg({{steps/normalised}} ORDER BY sensor) * 1e4, 0) / 1e4 AS health_index
    FROM cleaned JOIN scale USING (sensor) GROUP BY row_id
),
master AS (
    FROM ({{steps/life_labels}}) LEFT JOIN scores USING (row_id) JOIN ({{steps/regimes}}) USING (row_id)
)
