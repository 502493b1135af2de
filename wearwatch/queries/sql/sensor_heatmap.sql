WITH cells AS (
    SELECT *, min(value) OVER own AS low, max(value) OVER own AS high
    FROM ({{steps/fact_cells}}) WINDOW own AS (PARTITION BY sensor)
), norms AS (SELECT engine_id, replace(sensor, 'sensor', 'norm') AS name, {{steps/normalised}} AS norm FROM cells)
PIVOT norms ON name IN ({{steps/norms}}) USING avg(norm) GROUP BY engine_id
