-- The correlation of every two measures.
WITH long AS (
    SELECT measurement_id, measure, value,
        list_position([
            'pm25', 'pm10', 'nitric_oxide', 'no2', 'nox', 'nh3', 'so2', 'co', 'ozone', 'benzene',
            'toluene', 'air_temp', 'rh', 'ws', 'wd', 'rf', 'sr', 'bp'], measure) AS place
    FROM measurements UNPIVOT INCLUDE NULLS (value FOR measure IN (
        COLUMNS(* EXCLUDE (measurement_id, station_id, ts, inserted_at))))
)
SELECT a.measure AS measure_a, b.measure AS measure_b, count(a.value + b.value) AS readings,
    nullif(corr(a.value, b.value), 'nan') AS correlation
FROM long AS a JOIN long AS b USING (measurement_id) WHERE a.place < b.place GROUP BY ALL
