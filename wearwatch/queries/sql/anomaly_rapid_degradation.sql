SELECT * EXCLUDE (health_rise),
       printf('Health index rose %.1f%% within 5 cycles', round(health_rise * 100 * 10) / 10) AS detail
FROM ({{stream_rapid_degradation}})
