-- Count, mean, spread, extremes and quartiles of every measure in every export.
-- uses: extract_readings
SELECT file_name, measure, count(value) AS value_count, avg(value) AS mean_value,
    stddev_samp(value) AS std_value, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM extract_readings
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (file_name, row_no, ts))))
GROUP BY ALL
