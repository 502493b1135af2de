if(health_index < 0.30, 'Healthy',
   if(health_index < 0.55, 'Degrading', if(health_index < 0.75, 'Alert', 'Critical')))
