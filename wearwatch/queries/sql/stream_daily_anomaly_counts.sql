SELECT make_timestamp(epoch_us(detected_at))::DATE AS detected_on, anomaly_type, severity,
       count(*) AS occurrences, count(DISTINCT engine_id) AS engines_affected
FROM anomaly_log WHERE detected_at IS NOT NULL GROUP BY ALL
