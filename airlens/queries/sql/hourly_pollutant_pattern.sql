-- At which hours of the day PM2.5, PM10 and NO2 are highest.
-- uses: decimal_readings
SELECT hour(ts)::INTEGER AS hour_of_day,
    round(avg(100 * COLUMNS('^(pm25|pm10|no2)$'))) / 100 AS "avg_\1"
FROM decimal_readings WHERE pm25 IS NOT NULL GROUP BY ALL
