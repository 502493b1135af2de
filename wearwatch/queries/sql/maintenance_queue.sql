SELECT engine_id, total_rul AS life_cycles, final_health, failure_stage, primary_regime,
       (SELECT count(*) FROM anomaly_log WHERE engine_id = engines.engine_id) AS anomaly_count,
       {{steps/priority}},
       row_number() OVER (ORDER BY priority_rank DESC, final_health DESC NULLS LAST, engine_id) AS list_position
FROM (SELECT *, final_health AS health FROM engine_summary) AS engines
