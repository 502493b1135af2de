-- The cells of `readings`, filled within their engines and then with the median.
SELECT * REPLACE (coalesce(value, median(value) OVER (PARTITION BY sensor)) AS value)
FROM ({{steps/carried}})
