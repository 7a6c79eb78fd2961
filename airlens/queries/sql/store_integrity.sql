-- How many rows of each stored table break each of its constraints.
WITH station_rules AS (
    SELECT count(*) AS checked_rows,
           count(*) FILTER (station_id IS NULL OR station_name || city || state IS NULL) AS required_fields,
           count(station_id) - count(DISTINCT station_id) AS unique_id,
           count(station_name) - count(DISTINCT station_name) AS unique_name
    FROM stations),
reading_rules AS (
    SELECT count(*) AS checked_rows,
           count(*) FILTER (measurement_id IS NULL OR station_id IS NULL OR ts IS NULL) AS required_fields,
           count(*) FILTER (list_bool_or([NOT isfinite(v) FOR v IN [
               pm25, pm10, nitric_oxide, no2, nox, nh3, so2, co, ozone, benzene, toluene,
               air_temp, rh, ws, wd, rf, sr, bp]])) AS finite_values,
           count(*) FILTER (NOT (
               pm25 BETWEEN 0 AND 1500 AND pm10 BETWEEN 0 AND 2000 AND no2 BETWEEN 0 AND 500
               AND so2 BETWEEN 0 AND 500 AND co BETWEEN 0 AND 50 AND ozone BETWEEN 0 AND 600
               AND air_temp BETWEEN -10 AND 60 AND rh BETWEEN 0 AND 100)) AS physical_ranges,
           count(station_id) FILTER (NOT EXISTS (FROM stations s WHERE s.station_id = m.station_id)) AS known_station,
           count(measurement_id) - count(DISTINCT measurement_id) AS unique_id,
           count(station_id || ' ' || ts) - count(DISTINCT station_id || ' ' || ts) AS unique_station_and_time
    FROM measurements m)
SELECT 'stations' AS table_name, rule, checked_rows, violations
FROM (UNPIVOT station_rules ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME rule VALUE violations)
UNION ALL
SELECT 'measurements', rule, checked_rows, violations
FROM (UNPIVOT reading_rules ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME rule VALUE violations)
