SELECT engine_id, cycle, count(*) AS duplicate_count, count(reading_id) AS stored_count,
       if(engine_id IS NULL OR cycle IS NULL, 'null_key', 'duplicate') AS violation
FROM (FROM fact_readings UNION ALL BY NAME FROM fact_updates)
GROUP BY engine_id, cycle HAVING duplicate_count > 1 OR violation = 'null_key'
