-- Every station's monthly mean PM2.5.
SELECT station_name, left(ts::TEXT, 7) AS month, avg(pm25) AS avg_pm25
FROM measurements JOIN stations USING (station_id) GROUP BY ALL
