-- Station-days per air-quality category, with their share of all.
-- uses: station_day_levels, aqi_bands
SELECT category AS aqi_category, count(*) AS days,
    round(1000 * count(*) / (SELECT count(*) FROM station_day_levels)) / 10 AS pct
FROM station_day_levels JOIN aqi_bands ON level >= low AND level < high
GROUP BY category
