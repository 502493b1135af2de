SELECT maintenance_window, priority_rank, count(*) AS engine_count FROM ({{maintenance_queue}}) GROUP BY ALL
