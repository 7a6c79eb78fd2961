-- From which wind direction each station's PM2.5 comes.
WITH sectored AS (
    SELECT station_id, pm25,
        IF(ws < 1, 'Calm',
           ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][floor((wd + 22.5) / 45)::INTEGER + 1]
        ) AS sector
    FROM measurements WHERE pm25 IS NOT NULL AND (ws < 1 OR ws >= 1 AND wd BETWEEN 0 AND 360)
)
SELECT station_id, sector, count(*) AS readings, avg(pm25) AS avg_pm25,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY station_id) AS share_pct,
    100 * avg((pm25 > 60)::INTEGER) AS exceed_pct
FROM sectored GROUP BY station_id, sector
