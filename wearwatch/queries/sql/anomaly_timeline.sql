SELECT anomaly_id, engine_id,
       row_number() OVER (PARTITION BY engine_id ORDER BY cycle NULLS LAST, anomaly_id) AS event_no,
       cycle, anomaly_type, severity
FROM anomaly_log WHERE engine_id IS NOT NULL
