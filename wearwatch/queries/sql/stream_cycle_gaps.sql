SELECT engine_id, first_cycle, last_cycle, coalesce(min(gap_after_cycle), last_cycle) AS complete_through,
       count(missing_cycles) AS open_gaps, coalesce(sum(missing_cycles - 1), 0)::BIGINT AS absent_cycles,
       coalesce(max(missing_cycles - 1), 0) AS longest_gap
FROM (SELECT engine_id, min(cycle) AS first_cycle, max(cycle) AS last_cycle FROM fact_readings GROUP BY ALL)
LEFT JOIN ({{check_cycle_gaps}}) USING (engine_id)
GROUP BY engine_id, first_cycle, last_cycle
