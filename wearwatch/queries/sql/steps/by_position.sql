-- The settings and sensors in the list `field`.
field[3] AS op_setting_1, field[4] AS op_setting_2, field[5] AS op_setting_3,
field[6] AS sensor_01, field[7] AS sensor_02, field[8] AS sensor_03,
field[9] AS sensor_04, field[10] AS sensor_05, field[11] AS sensor_06,
field[12] AS sensor_07, field[13] AS sensor_08, field[14] AS sensor_09,
field[15] AS sensor_10, field[16] AS sensor_11, field[17] AS sensor_12,
field[18] AS sensor_13, field[19] AS sensor_14, field[20] AS sensor_15,
field[21] AS sensor_16, field[22] AS sensor_17, field[23] AS sensor_18,
field[24] AS sensor_19, field[25] AS sensor_20, field[26] AS sensor_21
