-- The cleaned readings with the id of their station.
-- uses: clean_readings, upsert_stations
SELECT station_id, c.* EXCLUDE (aqi_category)
FROM clean_readings AS c JOIN upsert_stations USING (station_name)
