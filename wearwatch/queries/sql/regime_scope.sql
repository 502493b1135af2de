FROM fact_readings WHERE engine_id IN (SELECT engine_id FROM engine_summary WHERE primary_regime = 'mid_lo')
