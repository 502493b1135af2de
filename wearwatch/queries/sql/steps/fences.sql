-- The quartiles and fences of the sensors in `cells` that have finite ones.
SELECT sensor, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
       q1 - 3 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence
FROM cells GROUP BY sensor HAVING isfinite(lower_fence) AND isfinite(upper_fence)
