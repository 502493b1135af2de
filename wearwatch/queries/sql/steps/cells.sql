-- One row per row of `readings` and sensor, with NaN as null.
SELECT row_id, engine_id, cycle, sensor, if(isnan(value), NULL, value) AS value
FROM readings UNPIVOT INCLUDE NULLS (value FOR sensor IN (COLUMNS('^sensor_')))
