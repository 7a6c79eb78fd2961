-- Smog episodes: unbroken runs of days above the PM2.5 limit.
-- uses: station_day_levels
WITH marked AS (
    SELECT *, day - (row_number() OVER (PARTITION BY station_id ORDER BY day))::INTEGER AS episode
    FROM station_day_levels WHERE level > 60
)
SELECT station_id, min(day) AS start_date, max(day) AS end_date, count(*) AS days,
    avg(level) AS avg_pm25, max(level) AS peak_pm25,
    first(day ORDER BY level DESC, day) AS peak_date
FROM marked GROUP BY station_id, episode
