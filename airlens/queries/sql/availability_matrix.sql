-- The share of rows that have each pollutant, by month of year.
-- uses: pollutant_limits, pollutant_values
FROM (
    SELECT pollutant, lower(strftime(ts, '%b')) AS month,
        round_even(1000 * count(value) / count(*), 0) / 10 AS share
    FROM pollutant_limits LEFT JOIN pollutant_values USING (pollutant) GROUP BY ALL
) PIVOT (max(share) FOR month IN (
    'jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'))
