WITH winners AS ({{steps/winners}})
SELECT engine_id, cycle, update_id, * EXCLUDE (engine_id, cycle, update_id, exported_at, reading_id)
FROM (FROM winners UNION ALL BY NAME FROM fact_readings ANTI JOIN winners USING (engine_id, cycle))
