SELECT engine_id, cycle, health_index, health_index > 0.60 AS above_alert_line FROM fact_readings
