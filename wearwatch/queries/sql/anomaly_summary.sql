SELECT anomaly_type, severity, count(*) AS occurrences, count(DISTINCT engine_id) AS engines_affected
FROM anomaly_log GROUP BY ALL
