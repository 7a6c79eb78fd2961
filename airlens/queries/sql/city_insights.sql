-- The headline record of every city.
-- uses: insights_by_place
SELECT * FROM insights_by_place WHERE state IS NOT NULL
