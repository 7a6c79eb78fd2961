-- The days on which each station broke each daily limit, per year.
-- uses: decimal_readings, pollutant_limits
WITH days AS (
    SELECT station_id, day, pollutant, avg(value) AS level
    FROM decimal_readings UNPIVOT (value FOR pollutant IN (pm25, pm10, no2, so2, co, ozone))
    GROUP BY ALL
)
SELECT station_id, year(day)::INTEGER AS year, pollutant, limit_value, count(*) AS valid_days,
    count(*) FILTER (level > limit_value) AS exceed_days,
    100 * avg((level > limit_value)::INTEGER) AS exceed_pct,
    avg(level) AS annual_mean, max(level) AS worst_day_mean
FROM days JOIN pollutant_limits USING (pollutant) GROUP BY ALL
