-- The newest update of each engine and cycle.
SELECT DISTINCT ON (engine_id, cycle) * FROM fact_updates WHERE engine_id IS NOT NULL AND cycle IS NOT NULL
ORDER BY exported_at DESC NULLS LAST, update_id DESC
