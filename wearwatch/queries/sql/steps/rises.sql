-- Each stored reading with its change in health since exactly five cycles earlier.
SELECT *, health_index - max(health_index) OVER (
    PARTITION BY engine_id ORDER BY cycle RANGE BETWEEN 5 PRECEDING AND 5 PRECEDING
) AS health_rise
FROM fact_readings
