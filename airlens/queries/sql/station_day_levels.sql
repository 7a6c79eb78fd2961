-- Each station-day's exact mean PM2.5.
-- uses: decimal_readings
SELECT station_id, day, avg(pm25) AS level
FROM decimal_readings WHERE pm25 IS NOT NULL GROUP BY ALL
