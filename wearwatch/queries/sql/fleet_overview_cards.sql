SELECT stage_filter, regime_filter, (SELECT count(*) FROM engine_summary) AS total_engines,
       count(DISTINCT engine_id) FILTER (health_stage = 'Critical') AS critical_engines,
       avg(health_index) FILTER (passes) AS fleet_health_score, avg(rul_capped) FILTER (passes) AS avg_rul,
       count(*) FILTER (passes) AS readings
FROM ({{steps/slicer_states}}) GROUP BY stage_filter, regime_filter
