WITH readings AS (
    SELECT DISTINCT ON (engine_id, cycle) * FROM raw_test WHERE engine_id IS NOT NULL AND cycle > 0 ORDER BY row_id
), ranges AS (
    SELECT sensor, min(value) AS low, max(value) AS high, low AS lower_fence, high AS upper_fence
    FROM ({{steps/fact_cells}}) GROUP BY sensor
), norms AS (
    SELECT *, {{steps/normalised}} AS norm
    FROM (SELECT * REPLACE ({{steps/clamped}} AS value) FROM ({{steps/cells}}) LEFT JOIN ranges USING (sensor))
)
SELECT engine_id, cycle, row_id, count(norm) AS sensors_used,
       round_even(avg(norm ORDER BY sensor) * 1e4, 0) / 1e4 AS health_index, {{steps/alert_level}} AS alert_level
FROM norms GROUP BY engine_id, cycle, row_id
