-- Every measure per `grp` of `selected`, given the readings under `any_stage` and the summary's `engines`.
SELECT grp,
    (SELECT count(*) FROM engines WHERE grp IS NOT DISTINCT FROM g.grp) AS total_engines,
    avg_rul,
    (SELECT count(DISTINCT engine_id) FROM any_stage
     WHERE grp IS NOT DISTINCT FROM g.grp AND health_stage = 'Critical') AS critical_engines,
    fleet_health_score,
    engines_at_risk,
    coalesce((SELECT count(DISTINCT engine_id) FROM any_stage
              WHERE grp IS NOT DISTINCT FROM g.grp AND health_stage IN ('Critical', 'Severe'))
             / (SELECT nullif(count(*), 0) FROM engines WHERE grp IS NOT DISTINCT FROM g.grp), 0) AS fleet_risk_pct,
    (SELECT avg(health_index) FILTER (cycle = last_cycle) - avg(health_index) FILTER (cycle = last_cycle - 10)
     FROM selected WHERE grp IS NOT DISTINCT FROM g.grp) AS degradation_rate_10cy,
    if(recent > 0 AND peak < 0.75, floor((0.75 - peak) / (recent / 20)), NULL)::BIGINT AS cycles_to_critical,
    coalesce(cycles_to_critical::VARCHAR, 'N/A') AS cycles_to_critical_text,
    {{steps/stage_color}} AS stage_color,
    (SELECT max(total_rul) FROM engines WHERE grp IS NOT DISTINCT FROM g.grp)
        - (SELECT avg(total_rul) FROM engine_summary) AS rul_vs_fleet_avg,
    coalesce(last_cycle / (SELECT nullif(max(max_cycle), 0) FROM engines WHERE grp IS NOT DISTINCT FROM g.grp), 0)
        * 100 AS life_elapsed_pct
FROM (
    SELECT grp, last_cycle, avg(rul_capped) AS avg_rul, avg(health_index) AS fleet_health_score,
           count(DISTINCT engine_id) FILTER (health_index > 0.5) AS engines_at_risk,
           max(health_index) AS peak, max(health_stage) AS greatest_stage,
           avg(health_index) FILTER (engine_id = last_engine AND cycle >= last_cycle - 20) AS recent
    FROM (SELECT *, max(cycle) OVER own AS last_cycle, max(engine_id) OVER own AS last_engine
          FROM selected WINDOW own AS (PARTITION BY grp))
    GROUP BY ALL
) AS g
