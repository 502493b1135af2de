SELECT engine_id, cycle, sensor, value AS sensor_value, rul_capped, health_stage
FROM ({{steps/fact_cells}}) WHERE value IS NOT NULL AND rul_capped IS NOT NULL
