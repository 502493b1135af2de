SELECT engine_id, sensor, last_cycle,
       list_avg(latest[:5]) AS roll5_mean, coalesce(list_stddev_samp(latest[:5]), 0) AS roll5_std,
       list_avg(latest[:10]) AS roll10_mean, coalesce(list_stddev_samp(latest[:10]), 0) AS roll10_std,
       list_avg(latest[:20]) AS roll20_mean, coalesce(list_stddev_samp(latest[:20]), 0) AS roll20_std
FROM (
    SELECT engine_id, sensor, max(cycle) AS last_cycle, list(value ORDER BY cycle DESC) AS latest
    FROM ({{steps/fact_cells}}) GROUP BY ALL
)
