-- Each station's PM2.5 outages of more than an hour.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts) AS number FROM measurements
)
SELECT station_id, ts AS gap_start, lead(ts) OVER station AS gap_end,
    date_sub('second', ts, lead(ts) OVER station) AS gap_seconds,
    lead(number) OVER station - number - 1 AS null_rows
FROM numbered WHERE pm25 IS NOT NULL
WINDOW station AS (PARTITION BY station_id ORDER BY ts)
QUALIFY gap_end > gap_start + INTERVAL 60 MINUTES
