-- The training rows with usable keys.
FROM raw_train WHERE engine_id IS NOT NULL AND cycle > 0
