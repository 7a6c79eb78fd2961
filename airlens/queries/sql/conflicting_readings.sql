-- Re-exported values that differ from the stored ones, and that a load would ignore.
-- uses: clean_readings
WITH exported AS (
    FROM clean_readings UNPIVOT INCLUDE NULLS (export_value FOR measure IN (
        COLUMNS(* EXCLUDE (file_name, row_no, station_name, ts, aqi_category))))
), kept AS (
    FROM measurements UNPIVOT INCLUDE NULLS (stored_value FOR measure IN (
        COLUMNS(* EXCLUDE (measurement_id, station_id, ts, inserted_at))))
)
SELECT file_name, row_no, measure, station_id, ts, stored_value, export_value
FROM exported JOIN stations USING (station_name) JOIN kept USING (station_id, ts, measure)
WHERE stored_value IS DISTINCT FROM export_value
