WITH training AS ({{steps/valid_train}}),
fitted AS (WITH {{steps/master}} FROM scale),
readings AS (FROM raw_test WHERE engine_id IS NOT NULL AND cycle > 0),
complete AS (
    SELECT * REPLACE (coalesce(value, median_value) AS value) FROM ({{steps/carried}}) JOIN fitted USING (sensor)
),
test_scores AS (
    SELECT row_id, round_even(avg({{steps/normalised}} ORDER BY sensor) * 1e4, 0) / 1e4 AS health_index
    FROM (SELECT * REPLACE ({{steps/clamped}} AS value) FROM complete) GROUP BY row_id
)
SELECT row_id, engine_id, cycle, health_index, op_regime, {{steps/alert_level}} AS alert_level
FROM readings LEFT JOIN test_scores USING (row_id) JOIN ({{steps/regimes}}) USING (row_id)
