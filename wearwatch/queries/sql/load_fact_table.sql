WITH outcomes AS (
    SELECT update_id, engine_id, cycle,
           CASE WHEN engine_id IS NULL OR cycle IS NULL THEN 'null_key'
                WHEN reading_id IS NOT NULL THEN 'already_stored'
                WHEN update_id > min(update_id) OVER (PARTITION BY engine_id, cycle) THEN 'repeated_key'
                ELSE 'inserted' END AS outcome
    FROM (SELECT DISTINCT update_id, engine_id, cycle FROM fact_updates)
    LEFT JOIN fact_readings USING (engine_id, cycle)
)
SELECT *, if(outcome = 'inserted', row_number() OVER (PARTITION BY outcome ORDER BY update_id), NULL)
          + (SELECT coalesce(max(reading_id), 0) FROM fact_readings) AS reading_id
FROM outcomes
