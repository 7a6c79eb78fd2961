-- How well the stations of each city agree hour by hour.
-- uses: decimal_readings
WITH hours AS (
    SELECT state, city, station_id, date_trunc('hour', ts) AS hour, avg(pm25) AS level
    FROM decimal_readings JOIN stations USING (station_id) WHERE pm25 IS NOT NULL GROUP BY ALL
)
SELECT a.station_id AS station_a, b.station_id AS station_b, count(*) AS shared_hours,
    nullif(corr(a.level, b.level), 'nan') AS correlation, avg(a.level - b.level) AS mean_difference,
    avg(abs(a.level - b.level)) AS mean_abs_difference
FROM hours AS a JOIN hours AS b USING (state, city, hour)
WHERE a.station_id < b.station_id GROUP BY ALL HAVING count(*) >= 24
