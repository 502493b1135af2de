WITH labels AS (
    SELECT delivery_id, row_number() OVER (PARTITION BY delivery_id ORDER BY line_id) AS label_no,
           try_cast(regexp_extract(line_text, '^[\s\v]*([0-9]{1,15})(\.0)?[\s\v]*$', 1) AS BIGINT) AS rul
    FROM label_lines WHERE regexp_matches(line_text, '[^\s\v]')
), engines AS (
    SELECT DISTINCT delivery_id, try_cast(regexp_extract(fields[1], '^([0-9]{1,15})(\.0)?$', 1) AS BIGINT) AS engine_id
    FROM ({{steps/split_lines}}) WHERE split = 'test' AND engine_id IS NOT NULL
)
SELECT delivery_id, label_no, engine_id, rul
FROM labels LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY engine_id) AS label_no FROM engines
) USING (delivery_id, label_no)
