SELECT line_id, split, field[1] AS engine_id, field[2] AS cycle, {{steps/by_position}}
FROM (SELECT *, fields AS field FROM ({{steps/split_lines}}))
WHERE len(fields) BETWEEN 1 AND 26
