SELECT engine_id, readings, max_cycle AS last_cycle, health AS latest_health, failure_stage AS latest_stage,
       (SELECT count(*) FROM anomaly_log WHERE engine_id = engines.engine_id) AS anomaly_count,
       {{steps/priority}}
FROM (SELECT *, final_health AS health FROM ({{rebuild_engine_summary}})) AS engines
JOIN (SELECT engine_id, count(*) AS readings FROM fact_readings GROUP BY ALL) USING (engine_id)
