-- Count, mean, extremes and limit check for every submitted search.
-- uses: requested_values, pollutant_limits
SELECT request_id, count(value) AS records, avg(value) AS mean_value, max(value) AS max_value,
    min(value) AS min_value, 100 * avg((value > limit_value)::INTEGER) AS exceed_pct
FROM search_requests
LEFT JOIN requested_values USING (request_id)
LEFT JOIN pollutant_limits USING (pollutant)
GROUP BY request_id
