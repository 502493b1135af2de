WITH grown_log AS (
    FROM anomaly_log
    UNION ALL BY NAME FROM ({{anomaly_rapid_degradation}})
    UNION ALL BY NAME FROM ({{anomaly_critical_rul}})
)
SELECT 'table' AS kind, 'fact_readings' AS name, count(*) AS row_count FROM fact_readings
UNION ALL SELECT 'table', 'engine_summary', count(*) FROM engine_summary
UNION ALL SELECT 'table', 'anomaly_log', count(*) FROM grown_log
UNION ALL SELECT 'check', 'check_duplicates', count(*) FROM ({{check_duplicates}}) WHERE stored_count > 1
UNION ALL SELECT 'check', 'check_cycle_gaps', count(*) FROM ({{check_cycle_gaps}})
UNION ALL SELECT 'check', 'check_nulls', 1
UNION ALL SELECT 'check', 'check_rul_monotonic', count(*) FROM ({{check_rul_monotonic}})
UNION ALL SELECT 'check', 'check_health_range', count(*) FROM ({{check_health_range}})
UNION ALL SELECT 'view', 'fleet_kpis', count(*) FROM ({{fleet_kpis}})
UNION ALL SELECT 'view', 'health_trajectory', count(*) FROM ({{health_trajectory}})
UNION ALL SELECT 'view', 'sensor_degradation', count(*) FROM ({{sensor_degradation}})
UNION ALL SELECT 'view', 'regime_analysis', count(*) FROM ({{regime_analysis}})
UNION ALL SELECT 'view', 'maintenance_queue', count(*) FROM ({{maintenance_queue}})
UNION ALL SELECT 'view', 'degradation_rate', count(*) FROM ({{degradation_rate}})
UNION ALL SELECT 'report', 'stage_distribution', count(*) FROM ({{stage_distribution}})
UNION ALL SELECT 'report', 'closest_to_failure', count(*) FROM ({{closest_to_failure}})
UNION ALL SELECT 'report', 'anomaly_summary', count(DISTINCT (anomaly_type, severity)) FROM grown_log
UNION ALL SELECT 'report', 'sensor_stats', count(*) FROM ({{sensor_stats}})
