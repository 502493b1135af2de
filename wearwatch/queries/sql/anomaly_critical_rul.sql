SELECT engine_id, cycle, 'CRITICAL_RUL' AS anomaly_type, 'CRITICAL' AS severity,
       'Engine RUL below 25 cycles — immediate maintenance required' AS detail
FROM ({{steps/uncovered}})
