-- Per station, the split of its days that best explains its ratio to the rest of its city.
WITH days AS (
    SELECT station_id, state, city, ts::DATE AS day, ln(nullif(avg(pm25), 0)) AS level
    FROM measurements JOIN stations USING (station_id)
    GROUP BY ALL HAVING avg(pm25) > 0),
ratios AS (
    SELECT own.station_id, day, own.level - avg(peer.level) AS log_ratio
    FROM days own JOIN days peer USING (state, city, day)
    WHERE own.station_id <> peer.station_id
    GROUP BY own.station_id, day, own.level),
splits AS (
    SELECT station_id, cut.day AS shift_date, var_pop(r.log_ratio) AS spread,
           count(*) FILTER (r.day < cut.day) AS days_before,
           count(*) FILTER (r.day >= cut.day) AS days_after,
           avg(r.log_ratio) FILTER (r.day < cut.day) AS earlier,
           avg(r.log_ratio) FILTER (r.day >= cut.day) AS later,
           round(days_before * days_after * pow((later - earlier) / count(*), 2), 10) AS explained
    FROM ratios cut JOIN ratios r USING (station_id)
    GROUP BY station_id, cut.day),
best AS (
    SELECT station_id, shift_date, days_before, days_after,
           exp(earlier) AS ratio_before, exp(later) AS ratio_after,
           abs(later - earlier) >= ln(1.2) AND explained > spread / 2 AS suspect
    FROM splits
    WHERE days_before >= 5 AND days_after >= 5
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY explained DESC, shift_date) = 1)
SELECT *,
    CASE WHEN shift_date IS NOT NULL THEN 'assessed'
         WHEN station_id NOT IN (SELECT station_id FROM stations) THEN 'unknown_station'
         WHEN station_id NOT IN (SELECT station_id FROM days) THEN 'no_pm25'
         WHEN station_id NOT IN (SELECT station_id FROM ratios) THEN 'no_peers'
         ELSE 'too_few_days' END AS status
FROM (SELECT DISTINCT station_id FROM measurements) LEFT JOIN best USING (station_id)
