-- The display colour of `greatest_stage`.
coalesce(MAP {
    'Critical': '#ef4444', 'Severe': '#f97316', 'Moderate': '#f59e0b', 'Early': '#84cc16', 'Healthy': '#22c55e'
}[greatest_stage], '#94a3b8')
