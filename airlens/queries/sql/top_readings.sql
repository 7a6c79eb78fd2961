-- The ten highest PM2.5 readings, with the other regulated pollutants at that moment.
SELECT station_id, ts, pm25, pm10, no2, so2, co, ozone
FROM measurements WHERE pm25 IS NOT NULL
QUALIFY row_number() OVER (ORDER BY pm25 DESC, ts, station_id) <= 10
