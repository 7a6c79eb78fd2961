-- The spells during which a station kept reporting PM2.5 above the limit.
WITH high AS (
    SELECT station_id, ts, pm25,
        ts > lag(ts) OVER (PARTITION BY station_id ORDER BY ts) + INTERVAL 60 MINUTES AS begins
    FROM measurements WHERE pm25 > 60
), marked AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY station_id ORDER BY ts) AS spell FROM high
)
SELECT station_id, min(ts) AS spell_start, max(ts) AS spell_end, count(*) AS readings,
    avg(pm25) AS avg_pm25, max(pm25) AS peak_pm25
FROM marked GROUP BY station_id, spell
