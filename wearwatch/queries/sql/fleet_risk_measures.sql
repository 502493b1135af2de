SELECT stage_filter, regime_filter,
       count(DISTINCT engine_id) FILTER (passes AND health_index > 0.50) AS engines_at_risk,
       coalesce(count(DISTINCT engine_id) FILTER (health_stage IN ('Critical', 'Severe'))
                / (SELECT nullif(count(*), 0) FROM engine_summary), 0) AS fleet_risk_pct
FROM ({{steps/slicer_states}}) GROUP BY stage_filter, regime_filter
