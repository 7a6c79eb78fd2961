-- The search statistics and limit check of all eight pollutants, over all readings.
-- uses: pollutant_limits, pollutant_values
SELECT pollutant, count(value) AS records, avg(value) AS mean_value, max(value) AS max_value,
    min(value) AS min_value, quantile_cont(value, 0.95) AS p95, limit_value,
    100 * avg((value > limit_value)::INTEGER) AS exceed_pct, max(value) <= limit_value AS compliant
FROM pollutant_limits LEFT JOIN pollutant_values USING (pollutant) GROUP BY pollutant, limit_value
