SELECT engine_id, stage_filter, cycle AS last_cycle, health_index AS current_health,
       max(health_index) OVER (series RANGE BETWEEN 10 PRECEDING AND 10 PRECEDING) AS previous_health,
       current_health - previous_health AS degradation_rate
FROM fact_readings JOIN ({{steps/stage_filters}}) ON stage_filter IN ('ALL', health_stage)
WINDOW series AS (PARTITION BY engine_id, stage_filter ORDER BY cycle)
QUALIFY lead(cycle) OVER series IS NULL
