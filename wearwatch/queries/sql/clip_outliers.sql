WITH readings AS ({{steps/valid_train}}), cells AS ({{steps/cells}}),
clipped AS (SELECT * REPLACE ({{steps/clamped}} AS value) FROM cells LEFT JOIN ({{steps/fences}}) USING (sensor))
PIVOT clipped ON sensor IN ({{steps/informative}}) USING first(value) GROUP BY row_id, engine_id, cycle
