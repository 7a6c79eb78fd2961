-- One row per station and day, with means, category and dominant pollutant.
-- uses: decimal_readings, aqi_bands
WITH days AS (
    SELECT station_id, day AS summary_date,
        round_even(avg(100 * COLUMNS('^(pm25|pm10|no2|so2|co|ozone)$')), 0) / 100 AS "avg_\1",
        round_even(max(100 * pm25)::DOUBLE, 0) / 100 AS max_pm25,
        [avg(20 * pm25), avg(12 * pm10), avg(15 * no2), avg(15 * so2)] AS loads_per_1200,
        avg(pm25) AS level, count(pm25) AS readings_count
    FROM decimal_readings GROUP BY station_id, day
)
SELECT station_id, summary_date, avg_pm25, max_pm25, avg_pm10, avg_no2, avg_so2, avg_co, avg_ozone,
    category AS aqi_category,
    ['PM25', 'PM10', 'NO2', 'SO2'][
        list_position(loads_per_1200, coalesce(list_max(loads_per_1200), 0))] AS dominant_poll,
    readings_count
FROM days LEFT JOIN aqi_bands ON level >= low AND level < high
