WITH failed AS (SELECT engine_id, min(cycle) AS failure FROM fact_readings WHERE rul = 0 GROUP BY engine_id),
policies AS (
    SELECT 'predictive' AS policy, k / 100 AS setting FROM range(1, 101) AS numbers(k)
    UNION ALL SELECT 'preventive', 5 * k FROM range(1, 101) AS numbers(k)
),
leads AS (
    SELECT policy, setting, engine_id,
           failure - if(
               policy = 'preventive',
               setting,
               (SELECT min(cycle) FROM fact_readings WHERE engine_id = failed.engine_id AND health_index > setting)
           ) AS lead
    FROM policies LEFT JOIN failed ON true
)
SELECT policy, setting,
       count(*) FILTER (lead >= 25) AS in_time,
       count(*) FILTER (lead BETWEEN 0 AND 24) AS late,
       count(engine_id) FILTER (lead IS NULL OR lead < 0) AS missed,
       avg(lead) FILTER (lead >= 0) AS avg_unused_cycles
FROM leads GROUP BY policy, setting
