-- Each station's monthly data capture, with absent rows counted as missing.
WITH calendar AS (
    SELECT station_id,
        unnest(generate_series(date_trunc('month', min(ts)), max(ts), INTERVAL 1 MONTH)) AS start
    FROM measurements GROUP BY station_id
), slots AS (
    SELECT station_id, date_trunc('month', ts) AS start, time_bucket('15 minutes', ts) AS slot, pm25
    FROM measurements
)
SELECT station_id, left(start::TEXT, 7) AS month, 96 * day(last_day(start)) AS expected_slots,
    count(DISTINCT slot) AS stored_slots,
    count(DISTINCT slot) FILTER (pm25 IS NOT NULL) AS pm25_slots,
    100 * pm25_slots / expected_slots AS capture_pct
FROM calendar LEFT JOIN slots USING (station_id, start) GROUP BY station_id, start
