WITH lives AS (
    SELECT primary_regime, min(cycle) FILTER (rul = 0) AS failed_at, coalesce(failed_at, max(cycle)) AS duration
    FROM fact_readings LEFT JOIN engine_summary USING (engine_id) GROUP BY engine_id, primary_regime
), events AS (
    SELECT primary_regime, failed_at AS cycle, at_risk, count(*) AS failures
    FROM (SELECT *, count(*) OVER (PARTITION BY primary_regime ORDER BY duration DESC) AS at_risk FROM lives)
    WHERE failed_at IS NOT NULL GROUP BY ALL
)
SELECT *, product(1 - failures / at_risk) OVER (PARTITION BY primary_regime ORDER BY cycle) AS survival FROM events
