-- Every PM2.5 reading.
SELECT ts, pm25 FROM measurements WHERE pm25 IS NOT NULL
