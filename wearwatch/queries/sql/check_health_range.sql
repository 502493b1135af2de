SELECT engine_id, cycle, health_index FROM fact_readings WHERE health_index NOT BETWEEN 0 AND 1
