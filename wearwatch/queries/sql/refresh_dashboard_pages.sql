FROM (
    SELECT 'fleet_overview', 'fleet_overview_cards', count(*) FROM ({{fleet_overview_cards}})
    UNION ALL SELECT 'fleet_overview', 'fleet_risk_measures', count(*) FROM ({{fleet_risk_measures}})
    UNION ALL SELECT 'fleet_overview', 'stage_and_regime_counts', count(*) FROM ({{stage_and_regime_counts}})
    UNION ALL SELECT 'fleet_overview', 'fleet_health_over_life', count(*) FROM ({{fleet_health_over_life}})
    UNION ALL SELECT 'fleet_overview', 'engine_vs_fleet', count(*) FROM ({{engine_vs_fleet}})
    UNION ALL SELECT 'engine_deep_dive', 'engine_health_trend', count(*) FROM ({{engine_health_trend}})
    UNION ALL SELECT 'engine_deep_dive', 'engine_sensor_panel', count(*) FROM ({{engine_sensor_panel}})
    UNION ALL SELECT 'engine_deep_dive', 'engine_detail_cards', count(*) FROM ({{engine_detail_cards}})
    UNION ALL SELECT 'engine_deep_dive', 'degradation_rate_10cy', count(*) FROM ({{degradation_rate_10cy}})
    UNION ALL SELECT 'engine_deep_dive', 'anomaly_timeline', count(*) FROM ({{anomaly_timeline}})
    UNION ALL SELECT 'engine_deep_dive', 'sensor_rul_correlation', count(*) FROM ({{sensor_rul_correlation}})
    UNION ALL SELECT 'sensor_analytics', 'sensor_vs_rul', count(*) FROM ({{sensor_vs_rul}})
    UNION ALL SELECT 'sensor_analytics', 'sensor_heatmap', count(*) FROM ({{sensor_heatmap}})
    UNION ALL SELECT 'sensor_analytics', 'sensor_boxplot', count(*) FROM ({{sensor_boxplot}})
    UNION ALL SELECT 'sensor_analytics', 'sensor_trend_lines', count(*) FROM ({{sensor_trend_lines}})
    UNION ALL SELECT 'maintenance_scheduling', 'maintenance_queue', count(*) FROM ({{maintenance_queue}})
    UNION ALL SELECT 'maintenance_scheduling', 'maintenance_urgency', count(*) FROM ({{maintenance_urgency}})
    UNION ALL SELECT 'maintenance_scheduling', 'fleet_risk_trend', count(*) FROM ({{fleet_risk_trend}})
    UNION ALL SELECT 'maintenance_scheduling', 'engines_nearing_failure', count(*) FROM ({{engines_nearing_failure}})
) AS datasets(page, dataset, row_count)
