-- A finite `value` scaled to `low`..`high`, flipped for a falling sensor.
if(NOT isfinite(value), NULL, if({{steps/is_falling}},
    1 - (value - low) / if(high = low, 1, high - low), (value - low) / if(high = low, 1, high - low)))
