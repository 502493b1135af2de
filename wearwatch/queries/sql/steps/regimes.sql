-- The regime of each row of `readings` on the grid of `training`.
SELECT row_id, concat(
    CASE WHEN isfinite(op_setting_1) IS NOT TRUE OR low_1 IS NULL THEN 'nan'
         WHEN low_1 = high_1 AND op_setting_1 = low_1 THEN 'mid'
         WHEN op_setting_1 <= low_1 + 1 * ((high_1 - low_1) / 3) THEN 'lo'
         WHEN op_setting_1 <= low_1 + 2 * ((high_1 - low_1) / 3) THEN 'mid' ELSE 'hi' END,
    '_',
    CASE WHEN isfinite(op_setting_2) IS NOT TRUE OR low_2 IS NULL THEN 'nan'
         WHEN op_setting_2 <= low_2 + 1 * ((high_2 - low_2) / 2) THEN 'lo' ELSE 'hi' END
) AS op_regime
FROM readings,
     (SELECT min(op_setting_1) AS low_1, max(op_setting_1) AS high_1 FROM training WHERE isfinite(op_setting_1)),
     (SELECT min(op_setting_2) AS low_2, max(op_setting_2) AS high_2 FROM training WHERE isfinite(op_setting_2))
