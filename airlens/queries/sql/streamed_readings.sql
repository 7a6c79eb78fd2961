-- The readings that a load stores, under the name of their station.
-- uses: inserted_readings
SELECT * EXCLUDE (file_name, row_no, station_id) FROM inserted_readings
