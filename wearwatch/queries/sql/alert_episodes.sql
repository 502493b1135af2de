WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY engine_id ORDER BY cycle)
              - row_number() OVER (PARTITION BY engine_id, alert_level ORDER BY cycle) AS run
    FROM ({{health_trajectory}})
)
SELECT engine_id, row_number() OVER (PARTITION BY engine_id ORDER BY min(cycle)) AS episode_no, alert_level,
       min(cycle) AS first_cycle, max(cycle) AS last_cycle, count(*) AS readings, max(health_index) AS peak_health
FROM runs GROUP BY engine_id, alert_level, run
