-- Each station's mean PM2.5 and its worst day.
-- uses: decimal_readings, daily_summary, aqi_bands
WITH means AS (
    SELECT station_id, avg(pm25) AS level FROM decimal_readings GROUP BY station_id
), worst AS (
    SELECT * FROM daily_summary WHERE avg_pm25 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY avg_pm25 DESC, summary_date) = 1
)
SELECT station_name, level AS avg_pm25, category, summary_date AS worst_date,
    worst.avg_pm25 AS worst_day_pm25, aqi_category AS worst_day_category
FROM means
JOIN stations USING (station_id)
LEFT JOIN worst USING (station_id)
LEFT JOIN aqi_bands ON level >= low AND level < high
