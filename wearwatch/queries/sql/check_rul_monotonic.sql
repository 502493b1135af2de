SELECT later.engine_id, later.cycle, earlier.rul AS prev_rul, later.rul, earlier.rul - later.rul AS rul_delta
FROM fact_readings AS later
ASOF JOIN fact_readings AS earlier ON later.engine_id = earlier.engine_id AND later.cycle > earlier.cycle
WHERE rul_delta < 0
