-- One row per engine of `master`.
SELECT engine_id, max(cycle) AS max_cycle, max(rul) AS total_rul,
       last(health_index ORDER BY cycle, row_id) FILTER (health_index IS NOT NULL) AS final_health,
       min(health_index) AS min_health, avg(health_index) AS mean_health,
       first(op_regime ORDER BY flights DESC, op_regime) AS primary_regime,
       last(health_stage ORDER BY cycle, row_id) FILTER (health_stage IS NOT NULL) AS failure_stage
FROM (SELECT *, count(op_regime) OVER (PARTITION BY engine_id, op_regime) AS flights FROM master)
GROUP BY engine_id
