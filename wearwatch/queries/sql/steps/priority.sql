-- The priority columns of a row's `health`.
if(health > 0.80, 1, if(health > 0.60, 2, if(health > 0.40, 3, 4)))::BIGINT AS priority_rank,
['Immediate', 'Within 50 cycles', 'Within 100 cycles', 'Scheduled'][priority_rank] AS maintenance_window
