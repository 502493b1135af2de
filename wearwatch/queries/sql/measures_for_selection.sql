WITH engines AS (SELECT *, primary_regime AS grp FROM engine_summary WHERE failure_stage IN ('Critical', 'Moderate')),
any_stage AS (FROM fact_readings JOIN engines USING (engine_id) WHERE op_regime IN ('mid_lo', 'mid_hi')),
selected AS (FROM any_stage WHERE health_stage IN ('Critical', 'Severe'))
SELECT * RENAME (grp AS primary_regime) FROM ({{steps/measures}})
