-- The headline record of the whole network.
-- uses: insights_by_place
SELECT * EXCLUDE (state, city, station_count) FROM insights_by_place WHERE state IS NULL
