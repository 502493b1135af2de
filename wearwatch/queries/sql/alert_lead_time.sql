WITH failures AS (SELECT engine_id, min(cycle) AS failure_cycle FROM fact_readings WHERE rul = 0 GROUP BY ALL),
verdicts AS (
    SELECT engine_id, cycle, unnest(['at_risk', 'alert_line', 'critical_level', 'rapid_degradation']) AS alert_rule,
           unnest([health_index > 0.50, health_index > 0.60, health_index >= 0.75, health_rise > 0.10]) AS fires
    FROM ({{steps/rises}})
)
SELECT engine_id, alert_rule, failure_cycle, min(cycle) FILTER (fires AND cycle <= failure_cycle) AS first_cycle,
       failure_cycle - first_cycle AS lead_cycles, coalesce(lead_cycles >= 25, false) AS in_time
FROM verdicts JOIN failures USING (engine_id) GROUP BY engine_id, alert_rule, failure_cycle
