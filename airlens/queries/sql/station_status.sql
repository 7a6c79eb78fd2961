-- Each station's latest PM2.5, and whether it has gone quiet.
-- uses: aqi_bands
WITH latest AS (
    SELECT station_id, count(*) AS readings, max(ts) AS last_ts,
        max(ts) FILTER (m.pm25 IS NOT NULL) AS pm25_ts, arg_max(m.pm25, ts) AS pm25
    FROM measurements AS m GROUP BY station_id
)
SELECT latest.*, category AS aqi_category,
    coalesce(pm25_ts + INTERVAL 24 HOURS < max(last_ts) OVER (), true) AS stale
FROM latest LEFT JOIN aqi_bands ON pm25 >= low AND pm25 < high
