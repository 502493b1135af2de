-- One row per stored reading and sensor.
FROM fact_readings UNPIVOT INCLUDE NULLS (value FOR sensor IN (COLUMNS('^sensor_')))
