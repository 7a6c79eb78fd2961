-- PM2.5, NO2 and CO on weekdays against weekends.
-- uses: decimal_readings
SELECT IF(isodow(ts) > 5, 'Weekend', 'Weekday') AS day_type,
    round(avg(100 * COLUMNS('^(pm25|no2|co)$'))) / 100 AS "avg_\1", count(*) AS readings
FROM decimal_readings WHERE pm25 IS NOT NULL GROUP BY ALL
