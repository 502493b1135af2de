SELECT engine_id, cycle, 'RAPID_DEGRADATION' AS anomaly_type,
       if(health_rise > 0.20, 'CRITICAL', 'WARNING') AS severity, health_rise
FROM ({{steps/rises}}) WHERE health_rise > 0.10
