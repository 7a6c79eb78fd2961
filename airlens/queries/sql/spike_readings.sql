-- PM2.5 readings that are physically possible, but far from the rest of their day.
-- uses: decimal_readings
WITH centred AS (
    SELECT station_id, day, ts, pm25, median(pm25) OVER (PARTITION BY station_id, day) AS middle
    FROM decimal_readings WHERE pm25 IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY station_id, day) >= 12
), spread AS (
    SELECT *, median(abs(pm25 - middle)) OVER (PARTITION BY station_id, day) AS deviation
    FROM centred
)
SELECT station_id, ts, pm25::DOUBLE AS pm25, middle::DOUBLE AS day_median,
    deviation::DOUBLE AS day_mad
FROM spread WHERE deviation > 0 AND abs(spread.pm25 - middle) > 10 * deviation
