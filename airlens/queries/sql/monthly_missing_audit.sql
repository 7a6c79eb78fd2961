-- Missing PM2.5 and PM10 values per month.
SELECT left(ts::TEXT, 7) AS month, count(*) AS total_slots,
    count(*) - count(pm25) AS missing_pm25, count(*) - count(pm10) AS missing_pm10,
    round(1000 * count(pm25) / count(*)) / 10 AS pm25_availability_pct
FROM measurements GROUP BY ALL
