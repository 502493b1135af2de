-- One row per sensor of the fact table, whether or not it has readings.
SELECT column_name AS sensor FROM (DESCRIBE fact_readings) WHERE starts_with(column_name, 'sensor_')
