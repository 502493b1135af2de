WITH ends AS (
    SELECT if(min(total_rul) = max(total_rul), 0.5, 0) AS pad, min(total_rul) - pad AS lo, max(total_rul) + pad AS hi
    FROM engine_summary HAVING count(total_rul) > 0
)
SELECT bin_no, lo + (bin_no - 1) * (hi - lo) / 30 AS bin_start, lo + bin_no * (hi - lo) / 30 AS bin_end,
       (SELECT count(*) FROM engine_summary
        WHERE if(total_rul = hi, 30, floor(30 * (total_rul - lo) / (hi - lo)) + 1) = bin_no) AS engine_count
FROM ends, range(1, 31) AS bins(bin_no)
