-- Interpolated PM2.5 for the readings that lack it, across gaps of up to two hours.
WITH valid AS (SELECT station_id, ts, pm25 FROM measurements WHERE pm25 IS NOT NULL)
SELECT m.station_id, m.ts, b.ts AS before_ts, a.ts AS after_ts,
    IF(a.ts <= b.ts + INTERVAL 2 HOURS,
       b.pm25 + (a.pm25 - b.pm25) * epoch(m.ts - b.ts) / epoch(a.ts - b.ts), NULL) AS filled_pm25
FROM measurements AS m
ASOF LEFT JOIN valid AS b ON m.station_id = b.station_id AND m.ts > b.ts
ASOF LEFT JOIN valid AS a ON m.station_id = a.station_id AND m.ts < a.ts
WHERE m.pm25 IS NULL
