-- Each month's mean PM2.5 and the category that it falls in.
-- uses: decimal_readings, aqi_bands
SELECT month, avg_pm25, category
FROM (SELECT left(day::TEXT, 7) AS month, avg(pm25) AS avg_pm25 FROM decimal_readings GROUP BY ALL)
LEFT JOIN aqi_bands ON avg_pm25 >= low AND avg_pm25 < high
