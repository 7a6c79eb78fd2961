-- The completeness of each reported pollutant.
-- uses: pollutant_limits, pollutant_values
SELECT pollutant, label, count(ts) AS total_readings, count(value) AS valid,
    total_readings - valid AS missing, 100 * valid / nullif(total_readings, 0) AS availability_pct,
    avg(value) AS mean_value, max(value) AS max_value
FROM pollutant_limits LEFT JOIN pollutant_values USING (pollutant) GROUP BY pollutant, label
