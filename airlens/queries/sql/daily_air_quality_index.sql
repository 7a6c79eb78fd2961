-- Each station-day's index from 0 to 500, and the pollutant that sets it.
-- uses: decimal_readings
WITH hours AS (
    SELECT station_id, day, date_trunc('hour', ts) AS hour, pollutant,
        sum(value) AS total, count(value) AS n
    FROM decimal_readings
    UNPIVOT INCLUDE NULLS (value FOR pollutant IN (pm25, pm10, no2, so2, co, ozone))
    GROUP BY ALL
), eight_hours AS (
    SELECT station_id, day, pollutant, sum(total) OVER span / sum(n) OVER span AS level
    FROM hours WHERE pollutant IN ('co', 'ozone')
    WINDOW span AS (
        PARTITION BY station_id, pollutant ORDER BY hour RANGE INTERVAL 7 HOURS PRECEDING)
    QUALIFY count(total) OVER span >= 6
), levels AS (
    SELECT station_id, day, pollutant, max(level) AS level FROM eight_hours GROUP BY ALL
    UNION ALL
    SELECT station_id, day, pollutant, sum(total) / sum(n)
    FROM hours WHERE pollutant NOT IN ('co', 'ozone') GROUP BY ALL HAVING count(total) >= 16
), scales(place, pollutant, edges) AS (
    VALUES
        (1, 'pm25', [0, 30, 60, 90, 120, 250, 380]), (2, 'pm10', [0, 50, 100, 250, 350, 430, 510]),
        (3, 'no2', [0, 40, 80, 180, 280, 400, 520]), (4, 'so2', [0, 40, 80, 380, 800, 1600, 2400]),
        (5, 'co', [0, 1, 2, 10, 17, 34, 51]), (6, 'ozone', [0, 50, 100, 168, 208, 748, 1288])
), placed AS (
    SELECT *, len(list_filter(edges[:6], lambda edge: edge <= level)) AS i,
        [0, 50, 100, 200, 300, 400, 500] AS steps
    FROM levels JOIN scales USING (pollutant)
), indices AS (
    SELECT *, least(500, round(round(
        steps[i] + (level - edges[i]) / (edges[i + 1] - edges[i]) * (steps[i + 1] - steps[i]), 10
    )))::INTEGER AS points
    FROM placed
), days AS (
    SELECT station_id, day,
        CASE WHEN count(place) < 3 THEN 'too_few_pollutants' WHEN min(place) > 2 THEN 'no_dust'
             ELSE 'indexed' END AS status
    FROM (SELECT DISTINCT station_id, day FROM hours) LEFT JOIN indices USING (station_id, day)
    GROUP BY station_id, day
)
SELECT station_id, day, max(points) FILTER (status = 'indexed') AS aqi,
    CASE WHEN aqi > 400 THEN 'Severe' WHEN aqi > 300 THEN 'Very Poor' WHEN aqi > 200 THEN 'Poor'
         WHEN aqi > 100 THEN 'Moderate' WHEN aqi > 50 THEN 'Satisfactory' WHEN aqi >= 0 THEN 'Good'
    END AS aqi_category,
    first(pollutant ORDER BY points DESC, place) FILTER (status = 'indexed') AS leading_pollutant,
    max(points) FILTER (place = 1) AS pm25_index, max(points) FILTER (place = 2) AS pm10_index,
    max(points) FILTER (place = 3) AS no2_index, max(points) FILTER (place = 4) AS so2_index,
    max(points) FILTER (place = 5) AS co_index, max(points) FILTER (place = 6) AS ozone_index,
    status
FROM days LEFT JOIN indices USING (station_id, day) GROUP BY station_id, day, status
