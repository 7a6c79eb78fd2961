-- Every value that each search selects.
-- uses: pollutant_values
WITH scoped AS (
    SELECT 'All Stations' AS station_name, pollutant, ts, value FROM pollutant_values
    UNION ALL
    SELECT station_name, pollutant, ts, value
    FROM pollutant_values JOIN stations USING (station_id) WHERE station_name <> 'All Stations'
)
SELECT request_id, grain, ts, value
FROM search_requests JOIN scoped USING (station_name, pollutant)
WHERE value IS NOT NULL
    AND ts::DATE BETWEEN coalesce(date_from, '-infinity') AND coalesce(date_to, 'infinity')
