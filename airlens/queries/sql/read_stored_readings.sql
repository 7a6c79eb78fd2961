-- All readings with the name of their station.
SELECT station_id, ts, station_name,
    pm25, pm10, nitric_oxide, no2, nox, nh3, so2, co, ozone, benzene, toluene,
    air_temp, rh, ws, wd, rf, sr, bp
FROM measurements LEFT JOIN stations USING (station_id)
