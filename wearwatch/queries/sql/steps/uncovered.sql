-- The stored readings in the critical zone that the log does not cover.
FROM (FROM fact_readings WHERE rul_capped < 25) AS reading
ANTI JOIN (FROM anomaly_log WHERE anomaly_type = 'CRITICAL_RUL') AS logged
    ON logged.engine_id = reading.engine_id AND logged.cycle <= reading.cycle
