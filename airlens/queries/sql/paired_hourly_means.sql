-- The daily course of PM2.5 beside that of NO2, on the readings that have both.
-- uses: decimal_readings
SELECT printf('%02d', hour(ts)) AS hour, round(avg(100 * COLUMNS('^(pm25|no2)$'))) / 100 AS "avg_\1"
FROM decimal_readings WHERE COLUMNS('^(pm25|no2)$') IS NOT NULL GROUP BY ALL
