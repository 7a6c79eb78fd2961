-- The seasonal pattern: mean and peak PM2.5 of each month.
-- uses: decimal_readings
SELECT left(day::TEXT, 7) AS month, round(avg(100 * pm25)) / 100 AS avg_pm25,
    round(max(pm25), 2)::DOUBLE AS peak_pm25, count(pm25) AS readings
FROM decimal_readings GROUP BY ALL HAVING readings > 0
