-- The extracted readings, clamped, with their station and air-quality category.
-- uses: extract_readings, resolve_export_stations, aqi_bands
WITH clamped AS (
    SELECT * REPLACE (
        IF(pm25 < 0, 0, IF(pm25 > 1500, 1500, pm25)) AS pm25,
        IF(pm10 < 0, 0, IF(pm10 > 2000, 2000, pm10)) AS pm10,
        IF(no2 < 0, 0, IF(no2 > 500, 500, no2)) AS no2,
        IF(so2 < 0, 0, IF(so2 > 500, 500, so2)) AS so2,
        IF(co < 0, 0, IF(co > 50, 50, co)) AS co,
        IF(ozone < 0, 0, IF(ozone > 600, 600, ozone)) AS ozone,
        IF(air_temp < -10, -10, IF(air_temp > 60, 60, air_temp)) AS air_temp,
        IF(rh < 0, 0, IF(rh > 100, 100, rh)) AS rh)
    FROM extract_readings
)
SELECT file_name, row_no, station_name, ts,
    pm25, pm10, nitric_oxide, no2, nox, nh3, so2, co, ozone, benzene, toluene,
    air_temp, rh, ws, wd, rf, sr, bp, category AS aqi_category
FROM clamped
JOIN resolve_export_stations USING (file_name)
LEFT JOIN aqi_bands ON pm25 >= low AND pm25 < high
