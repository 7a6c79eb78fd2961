-- Monitored and polluted station-hours per state and month.
SELECT state, left(ts::TEXT, 7) AS month, count(*) AS readings,
    count(DISTINCT (station_id, date_trunc('hour', ts))) AS station_hours,
    count(DISTINCT (station_id, date_trunc('hour', ts))) FILTER (pm25 > 60) AS high_station_hours
FROM measurements JOIN stations USING (station_id) WHERE pm25 IS NOT NULL GROUP BY ALL
