SELECT sensor, cycle_pct, count(*) AS value_count, avg(value) AS avg_value
FROM ({{steps/fact_cells}}) WHERE value IS NOT NULL AND cycle_pct IS NOT NULL GROUP BY ALL
