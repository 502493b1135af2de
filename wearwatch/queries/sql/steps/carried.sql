-- The cells of `readings`, filled within their engines.
SELECT * REPLACE (coalesce(
    last_value(value IGNORE NULLS) OVER (series ROWS UNBOUNDED PRECEDING),
    first_value(value IGNORE NULLS) OVER (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
) AS value)
FROM ({{steps/cells}})
WINDOW series AS (PARTITION BY engine_id, sensor ORDER BY cycle, row_id)
