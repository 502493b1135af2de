SELECT engine_id, cycle, rul_capped, health_index
FROM ({{steps/uncovered}})
JOIN (SELECT engine_id, min(cycle) AS cycle FROM fact_readings WHERE rul_capped < 25 GROUP BY ALL)
    USING (engine_id, cycle)
