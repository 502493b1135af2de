SELECT split, count(row_id) AS row_count, 26::BIGINT AS column_count, count(DISTINCT engine_id) AS engine_count,
       count(row_id) FILTER (cycle IS NULL OR cycle <= 0) AS bad_cycle_rows,
       count(row_id) FILTER (cycle > 0 AND engine_id IS NULL) AS no_engine_rows,
       count(engine_id) FILTER (cycle > 0) AS valid_rows
FROM (SELECT unnest(['train', 'test']) AS split)
LEFT JOIN (SELECT 'train' AS split, * FROM raw_train UNION ALL SELECT 'test', * FROM raw_test) USING (split)
GROUP BY split
