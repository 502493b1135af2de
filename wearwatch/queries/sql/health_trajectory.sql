SELECT engine_id, cycle, cycle_pct, rul_capped, health_index, health_stage, op_regime,
       {{steps/alert_level}} AS alert_level
FROM fact_readings
