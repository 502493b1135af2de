SELECT engine_id, cycle, cycle_pct, sensor, value AS sensor_value FROM ({{steps/fact_cells}})
