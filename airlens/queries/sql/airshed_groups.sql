-- Groups of stations in a state whose daily PM2.5 rises and falls together.
-- uses: station_day_levels
WITH RECURSIVE days AS (
    SELECT * FROM station_day_levels JOIN stations USING (station_id)
), links AS (
    SELECT a.station_id AS one, b.station_id AS other
    FROM days AS a JOIN days AS b USING (state, day) WHERE a.station_id <> b.station_id
    GROUP BY ALL HAVING count(*) >= 7 AND nullif(corr(a.level, b.level), 'nan') >= 0.9
), reached(station_id, member) AS (
    SELECT DISTINCT station_id, station_id FROM days
    UNION
    SELECT station_id, other FROM reached JOIN links ON one = member
)
SELECT station_id, min(member) AS airshed_id, count(*) AS airshed_size,
    (SELECT count(*) FROM links WHERE one = station_id) AS links
FROM reached GROUP BY station_id
