-- The 30 station-days that broke the PM2.5 limit worst.
-- uses: daily_summary
SELECT station_id, summary_date, avg_pm25 AS daily_avg_pm25, aqi_category
FROM daily_summary WHERE avg_pm25 > 60
QUALIFY row_number() OVER (ORDER BY avg_pm25 DESC, summary_date, station_id) <= 30
