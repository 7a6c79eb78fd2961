-- One row per reading and reported pollutant, nulls included.
SELECT station_id, ts, pollutant, value
FROM measurements
UNPIVOT INCLUDE NULLS (value FOR pollutant IN (pm25, pm10, no2, so2, co, ozone, nitric_oxide, nh3))
