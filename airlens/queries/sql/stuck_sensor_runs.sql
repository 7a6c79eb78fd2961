-- Stretches in which an analyser reported the same PM2.5 eight times or more.
WITH marked AS (
    SELECT station_id, ts, pm25,
        row_number() OVER (PARTITION BY station_id ORDER BY ts)
            - row_number() OVER (PARTITION BY station_id, pm25 ORDER BY ts) AS run
    FROM measurements WHERE pm25 IS NOT NULL
)
SELECT station_id, min(ts) AS run_start, max(ts) AS run_end, pm25, count(*) AS readings
FROM marked GROUP BY station_id, pm25, run HAVING count(*) >= 8
