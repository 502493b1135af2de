SELECT count(*) AS total_engines, round(avg(total_rul), 1) AS avg_engine_life_cycles,
       round(min(total_rul), 1) AS shortest_life, round(max(total_rul), 1) AS longest_life,
       if(total_engines > 0, count(*) FILTER (failure_stage = 'Critical'), NULL) AS engines_critical,
       if(total_engines > 0, count(*) FILTER (failure_stage = 'Severe'), NULL) AS engines_severe,
       round(avg(mean_health), 3) AS avg_fleet_health, round(avg(final_health), 3) AS avg_health_at_failure
FROM engine_summary
