-- The export rows that a load would not store, with the reason.
-- uses: incoming_readings, inserted_readings
SELECT file_name, row_no, raw.ts AS raw_ts,
    CASE WHEN i.ts IS NULL THEN 'bad_timestamp'
         WHEN m.ts IS NOT NULL THEN 'already_stored'
         ELSE 'repeated' END AS reason
FROM export_rows AS raw
ANTI JOIN inserted_readings USING (file_name, row_no)
LEFT JOIN incoming_readings AS i USING (file_name, row_no)
LEFT JOIN measurements AS m ON m.station_id = i.station_id AND m.ts = i.ts
