SELECT sensor, min(value) AS min_val, max(value) AS max_val,
       round(avg(value), 2) AS avg_val, round(stddev_samp(value), 3) AS std_val
FROM (SELECT unnest(['sensor_02', 'sensor_04', 'sensor_07', 'sensor_11', 'sensor_15']) AS sensor)
LEFT JOIN ({{steps/fact_cells}}) USING (sensor) GROUP BY sensor
