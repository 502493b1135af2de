-- Each level gives the tables' names their rows after one more step.
WITH merged AS ({{upsert_fact_readings}}),
refreshed AS ({{refresh_engine_summary}}),
grown_log AS (
    WITH fact_readings AS (FROM merged)
    SELECT engine_id FROM anomaly_log
    UNION ALL SELECT engine_id FROM ({{anomaly_rapid_degradation}})
    UNION ALL SELECT engine_id FROM ({{anomaly_critical_rul}})
)
FROM (WITH engine_summary AS (FROM refreshed), anomaly_log AS (FROM grown_log) FROM ({{maintenance_queue}}))
