SELECT line_id, split, engine_number AS engine_id, cycle_number AS cycle, {{steps/by_position}}
FROM (SELECT *, numbers AS field FROM ({{steps/split_lines}}))
WHERE len(fields) <= 26 AND engine_number IS NOT NULL AND cycle_number > 0
