CASE WHEN rul >= 125 THEN 'Healthy' WHEN rul >= 100 THEN 'Early' WHEN rul >= 50 THEN 'Moderate'
     WHEN rul >= 25 THEN 'Severe' WHEN rul < 25 THEN 'Critical' END
