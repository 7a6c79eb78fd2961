-- The exported readings that are new.
-- uses: inserted_readings
SELECT * EXCLUDE (file_name, row_no, station_name) FROM inserted_readings
