sensor IN ('sensor_07', 'sensor_08', 'sensor_09', 'sensor_11', 'sensor_15')
