-- Monthly PM2.5 figures at station, city, state and network level.
SELECT left(ts::TEXT, 7) AS month,
    CASE grouping(state, city, station_name)
        WHEN 0 THEN 'station' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'network' END AS level,
    state, city, station_name, count(DISTINCT station_id) AS station_count, count(*) AS readings,
    avg(pm25) AS avg_pm25, max(pm25) AS peak_pm25, count(*) FILTER (pm25 > 60) AS readings_above
FROM measurements JOIN stations USING (station_id) WHERE pm25 IS NOT NULL
GROUP BY month, ROLLUP (state, city, station_name)
