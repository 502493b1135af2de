WITH readings AS ({{steps/valid_train}}), cells AS ({{steps/cells}}),
ranges AS (SELECT sensor, min(value) AS low, max(value) AS high FROM cells WHERE isfinite(value) GROUP BY sensor),
norms AS (
    SELECT row_id, engine_id, cycle, replace(sensor, 'sensor', 'norm') AS name, {{steps/normalised}} AS norm
    FROM cells LEFT JOIN ranges USING (sensor) WHERE NOT {{steps/is_listed}}
)
FROM (PIVOT norms ON name IN ({{steps/norms}}) USING first(norm) GROUP BY row_id, engine_id, cycle)
JOIN (
    SELECT row_id, round_even(avg(norm ORDER BY name) * 1e4, 0) / 1e4 AS health_index FROM norms GROUP BY row_id
) USING (row_id)
