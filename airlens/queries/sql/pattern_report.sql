-- The five sections of the patterns page. The wind bins are in m/s.
-- uses: decimal_readings
WITH bins(label, low, high) AS (
    VALUES ('<1 m/s', 0, 1), ('1–2', 1, 2), ('2–3', 2, 3), ('3–5', 3, 5), ('>5', 5, 100)
), tenths AS (
    SELECT round_even(avg(10 * pm25) FILTER (isodow(ts) <= 5), 0) AS weekday,
        round_even(avg(10 * pm25) FILTER (isodow(ts) > 5), 0) AS weekend
    FROM decimal_readings
)
SELECT 'hour' AS section, strftime(ts, '%H:00') AS label, avg(pm25) AS amount
FROM measurements GROUP BY ALL
UNION ALL
SELECT 'day_type', IF(isodow(ts) > 5, 'Weekend', 'Weekday'), avg(pm25)
FROM measurements GROUP BY ALL
UNION ALL
SELECT 'wind', label, avg(pm25)
FROM measurements JOIN bins ON ws > low AND ws <= high WHERE pm25 IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'gap', IF(weekday > weekend, 'Weekday', 'Weekend'), abs(weekday - weekend) / 10
FROM tenths WHERE weekday - weekend IS NOT NULL
UNION ALL
SELECT 'pollutant', pollutant, round_even(avg(100 * value), 0) / 100
FROM decimal_readings UNPIVOT (value FOR pollutant IN (pm25, pm10, no2, so2, co, ozone))
GROUP BY ALL
