SELECT delivery_id, split, count(*) AS line_count, count(*) FILTER (len(fields) = 0) AS blank_lines,
       count(*) FILTER (len(fields) > 26) AS overlong_lines,
       line_count - blank_lines - overlong_lines - count(engine_id) AS bad_key_lines,
       count(engine_id) AS valid_lines, count(DISTINCT engine_id) AS engine_count
FROM ({{steps/split_lines}}) LEFT JOIN ({{validate_staged_rows}}) USING (line_id, split)
GROUP BY delivery_id, split
