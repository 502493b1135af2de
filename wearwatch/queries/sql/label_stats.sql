SELECT min(rul) AS min_rul, max(rul) AS max_rul, min(rul_capped) AS min_rul_capped,
       max(rul_capped) AS max_rul_capped, avg(health_index) AS mean_health, stddev_samp(health_index) AS std_health
FROM fact_readings
