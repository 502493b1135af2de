WITH master AS (
    SELECT *, 0 AS row_id FROM ({{stream_upsert_fact}}) QUALIFY count(update_id) OVER (PARTITION BY engine_id) > 0
)
SELECT *, true AS refreshed FROM ({{steps/summary}})
UNION ALL
SELECT *, false FROM engine_summary ANTI JOIN master USING (engine_id)
