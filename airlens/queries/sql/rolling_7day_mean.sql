-- The network's daily PM2.5, smoothed over seven days of data.
-- uses: decimal_readings
WITH days AS (
    SELECT day, avg(100 * pm25) AS hundredths FROM decimal_readings GROUP BY day
)
SELECT day, round(hundredths) / 100 AS daily_avg,
    round(round(avg(hundredths) OVER (ORDER BY day ROWS 6 PRECEDING), 9)) / 100 AS rolling_7day_avg
FROM days WHERE hundredths IS NOT NULL
