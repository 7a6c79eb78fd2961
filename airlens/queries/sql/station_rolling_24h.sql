-- Every station's trailing 24-hour PM2.5 and its category, hour by hour.
-- uses: decimal_readings, aqi_bands
WITH valid AS (
    SELECT station_id, date_trunc('hour', ts) AS hour_start, pm25
    FROM decimal_readings WHERE pm25 IS NOT NULL
), spans AS (
    SELECT DISTINCT station_id, hour_start,
        avg(pm25) OVER (PARTITION BY station_id, hour_start) AS hourly_pm25,
        count(*) OVER span AS readings_24h, avg(pm25) OVER span AS pm25_24h
    FROM valid
    WINDOW span AS (PARTITION BY station_id ORDER BY hour_start RANGE INTERVAL 23 HOURS PRECEDING)
)
SELECT spans.*, category AS aqi_category
FROM spans JOIN aqi_bands ON pm25_24h >= low AND pm25_24h < high
