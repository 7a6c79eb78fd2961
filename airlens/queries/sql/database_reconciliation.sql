-- What a database holds for each station once the tables are published.
SELECT station_id, station_name, count(ts) AS readings, count(pm25) AS pm25_readings,
    count(DISTINCT ts::DATE) AS summary_days, avg(pm25) AS avg_pm25,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM stations FULL JOIN measurements USING (station_id) GROUP BY ALL
