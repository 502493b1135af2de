WITH master AS (SELECT *, reading_id AS row_id FROM fact_readings)
{{steps/summary}}
