SELECT engine_id,
       CASE WHEN count(summary.engine_id) = 0 THEN 'no_summary' WHEN count(reading_id) = 0 THEN 'no_readings'
            WHEN max_cycle IS NULL THEN 'no_max_cycle' WHEN max_cycle < max(cycle) THEN 'summary_behind'
            WHEN max_cycle > max(cycle) THEN 'summary_ahead' END AS finding,
       count(reading_id) AS readings, max(cycle) AS last_cycle, max_cycle
FROM fact_readings FULL JOIN engine_summary AS summary USING (engine_id)
GROUP BY engine_id, max_cycle HAVING finding IS NOT NULL
