-- Grouping by a column of the fact does not reach the summary, so every group has all engines.
WITH selected AS (SELECT *, op_regime AS grp FROM fact_readings), any_stage AS (FROM selected),
engines AS (FROM engine_summary, (SELECT DISTINCT grp FROM selected))
SELECT * RENAME (grp AS op_regime) FROM ({{steps/measures}})
