-- One record per city, and one without state and city for the whole network.
-- uses: decimal_readings
WITH placed AS (
    SELECT [state, city] AS place, r.* FROM decimal_readings AS r JOIN stations USING (station_id)
    UNION ALL
    SELECT [], * FROM decimal_readings
), months AS (
    SELECT place, month(ts) AS number, strftime(ts, '%b') AS name, avg(10 * pm25) AS tenths
    FROM placed WHERE pm25 IS NOT NULL GROUP BY ALL
), hours AS (
    SELECT place, strftime(ts, '%H:00') AS name, avg(10 * pm25) AS tenths
    FROM placed WHERE pm25 IS NOT NULL GROUP BY ALL
), days AS (
    SELECT place, day, avg(pm25) AS level FROM placed GROUP BY ALL
), month_extremes AS (
    SELECT place,
        first(name ORDER BY tenths DESC, number) AS worst_month,
        round_even(max(tenths), 0) / 10 AS worst_month_pm25,
        first(name ORDER BY tenths, number) AS best_month,
        round_even(min(tenths), 0) / 10 AS best_month_pm25
    FROM months GROUP BY place
), hour_extremes AS (
    SELECT place,
        first(name ORDER BY tenths DESC, name) AS worst_hour,
        round_even(max(tenths), 0) / 10 AS worst_hour_pm25,
        first(name ORDER BY tenths, name) AS best_hour,
        round_even(min(tenths), 0) / 10 AS best_hour_pm25
    FROM hours GROUP BY place
), exceedances AS (
    SELECT place, count(*) FILTER (level > 60) AS naaqs_exceed_days,
        round_even(1000 * naaqs_exceed_days / count(*), 0) / 10 AS naaqs_exceed_pct
    FROM days GROUP BY place
), contrasts AS (
    SELECT place, count(DISTINCT station_id) AS station_count,
        avg(10 * pm25) FILTER (isodow(ts) <= 5) AS weekday,
        avg(10 * pm25) FILTER (isodow(ts) > 5) AS weekend,
        avg(10 * pm25) FILTER (ws < 1) AS calm, avg(10 * pm25) FILTER (ws >= 3) AS windy
    FROM placed GROUP BY place
)
SELECT place[1] AS state, place[2] AS city, station_count,
    month_extremes.* EXCLUDE (place), hour_extremes.* EXCLUDE (place),
    round_even(weekday, 0) / 10 AS weekday_pm25, round_even(weekend, 0) / 10 AS weekend_pm25,
    naaqs_exceed_days, naaqs_exceed_pct,
    round_even(calm, 0) / 10 AS calm_pm25, round_even(windy, 0) / 10 AS windy_pm25,
    round_even(round(calm - windy, 10), 0) / 10 AS wind_lift
FROM contrasts
JOIN exceedances USING (place)
LEFT JOIN month_extremes USING (place)
LEFT JOIN hour_extremes USING (place)
