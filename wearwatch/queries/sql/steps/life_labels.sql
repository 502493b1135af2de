-- The labels of run-to-failure `readings`.
SELECT row_id, engine_id, cycle, life - cycle AS rul, least(rul, 125) AS rul_capped,
       {{steps/stage_of_rul}} AS health_stage, round_even(cycle / life * 1e4, 0) / 1e4 AS cycle_pct
FROM (SELECT *, max(cycle) OVER (PARTITION BY engine_id) AS life FROM readings)
