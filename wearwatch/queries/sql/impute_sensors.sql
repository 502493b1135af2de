WITH readings AS ({{steps/valid_train}})
FROM (SELECT row_id, engine_id, cycle, if(isnan(COLUMNS('^op_')), NULL, COLUMNS('^op_')) FROM readings)
JOIN (
    PIVOT ({{steps/filled}}) ON sensor IN (
        sensor_01, sensor_02, sensor_03, sensor_04, sensor_05, sensor_06, sensor_07, sensor_08, sensor_09,
        sensor_10, sensor_11, sensor_12, sensor_13, sensor_14, sensor_15, sensor_16, sensor_17, sensor_18,
        sensor_19, sensor_20, sensor_21
    ) USING first(value) GROUP BY row_id
) USING (row_id)
