SELECT column_name, count(*) FILTER (value IS NULL OR isnan(value)) AS null_count,
       100 * null_count / count(*) AS null_pct
FROM ({{steps/valid_train}}) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^(op_setting|sensor)_')))
GROUP BY column_name HAVING null_count > 0
