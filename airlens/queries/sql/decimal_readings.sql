-- The readings with the regulated pollutants as decimals, whose means are exact.
SELECT station_id, ts, ts::DATE AS day, ws, wd,
    COLUMNS('^(pm25|pm10|no2|so2|co|ozone)$')::DECIMAL(24, 12)
FROM measurements
