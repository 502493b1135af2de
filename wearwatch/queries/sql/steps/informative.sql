sensor_02, sensor_03, sensor_04, sensor_07, sensor_08, sensor_09, sensor_11,
sensor_12, sensor_13, sensor_14, sensor_15, sensor_17, sensor_20, sensor_21
