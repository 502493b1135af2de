SELECT fact.* EXCLUDE (reading_id)
           REPLACE (nullif(health_stage, '') AS health_stage, nullif(op_regime, '') AS op_regime),
       summary.engine_id IS NOT NULL AS has_summary,
       summary.* EXCLUDE (engine_id)
           REPLACE (nullif(primary_regime, '') AS primary_regime, nullif(failure_stage, '') AS failure_stage)
FROM fact_readings AS fact LEFT JOIN engine_summary AS summary ON fact.engine_id = summary.engine_id
