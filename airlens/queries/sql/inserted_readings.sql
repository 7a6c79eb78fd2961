-- The incoming readings that a load stores.
-- uses: incoming_readings
SELECT * FROM incoming_readings ANTI JOIN measurements USING (station_id, ts)
QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY file_name, row_no) = 1
