SELECT engine_id, total_rul, final_health, failure_stage, total_rul - avg(total_rul) OVER () AS rul_vs_fleet_avg,
       if(coalesce(max_cycle, 0) = 0, 0,
          (SELECT max(cycle) FROM fact_readings WHERE engine_id = summary.engine_id) / max_cycle * 100
       ) AS life_elapsed_pct
FROM engine_summary AS summary
