-- Per export and measure: the markers, junk and impossible values that cleaning hides.
-- uses: typed_export_rows
WITH cells AS (
    FROM export_rows
    UNPIVOT INCLUDE NULLS (cell FOR measure IN (
        COLUMNS(* EXCLUDE (file_name, row_no, ts, remarks))))
), parsed AS (
    FROM typed_export_rows
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (file_name, row_no, ts))))
), ranges(measure, low, high) AS (
    VALUES ('pm25', 0, 1500), ('pm10', 0, 2000), ('no2', 0, 500), ('so2', 0, 500), ('co', 0, 50),
        ('ozone', 0, 600), ('air_temp', -10, 60), ('rh', 0, 100)
)
SELECT file_name, measure,
    count(*) FILTER (cell IS NULL OR trim(cell, ' ') IN ('NA', 'None', '---', '')) AS missing,
    count(value) AS numbers, count(*) - missing - numbers AS junk,
    count(*) FILTER (value < low) AS below_range, count(*) FILTER (value > high) AS above_range
FROM cells JOIN parsed USING (file_name, row_no, measure) LEFT JOIN ranges USING (measure)
GROUP BY file_name, measure
