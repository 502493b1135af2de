-- New keys are numbered by engine and cycle.
SELECT coalesce(
           stored.reading_id,
           (SELECT coalesce(max(reading_id), 0) FROM fact_readings)
           + row_number() OVER (PARTITION BY stored.reading_id ORDER BY engine_id, cycle)
       ) AS reading_id,
       merged.* EXCLUDE (update_id),
       if(update_id IS NULL, 'kept', if(stored.reading_id IS NULL, 'inserted', 'updated')) AS merge_action
FROM ({{stream_upsert_fact}}) AS merged LEFT JOIN fact_readings AS stored USING (engine_id, cycle)
