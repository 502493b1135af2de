SELECT *, if(rul > 125, 125, rul) AS rul_capped, {{steps/stage_of_rul}} AS health_stage
FROM (
    SELECT row_id, engine_id, cycle, rul + max(cycle) OVER (PARTITION BY engine_id) - cycle AS rul
    FROM raw_test LEFT JOIN test_labels USING (engine_id) WHERE engine_id IS NOT NULL AND cycle > 0
)
