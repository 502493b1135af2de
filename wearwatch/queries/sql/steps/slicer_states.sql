-- Every state of the two slicers, with the readings that pass its regime filter.
SELECT *, reading_id IS NOT NULL AND stage_filter IN ('ALL', health_stage) AS passes
FROM ({{steps/stage_filters}})
CROSS JOIN (SELECT unnest(['ALL', 'lo_lo', 'lo_hi', 'mid_lo', 'mid_hi', 'hi_lo', 'hi_hi']) AS regime_filter)
LEFT JOIN fact_readings ON regime_filter IN ('ALL', op_regime)
