-- The station-hours in which a pollutant's mean is above its limit.
-- uses: decimal_readings, pollutant_limits
SELECT station_id, date_trunc('hour', ts) AS hour_start, pollutant, station_name, limit_value,
    avg(value) AS mean_value, max(value)::DOUBLE AS max_value, count(*) AS readings
FROM (FROM decimal_readings UNPIVOT (value FOR pollutant IN (pm25, pm10, no2, so2, co, ozone)))
JOIN pollutant_limits USING (pollutant)
LEFT JOIN stations USING (station_id)
GROUP BY ALL HAVING mean_value > limit_value
