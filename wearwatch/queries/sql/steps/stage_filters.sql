-- The positions of the stage slicer.
SELECT unnest(['ALL', 'Critical', 'Severe', 'Moderate', 'Early', 'Healthy']) AS stage_filter
