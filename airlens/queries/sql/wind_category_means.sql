-- Whether wind clears the air: mean PM2.5 in four wind categories.
-- uses: decimal_readings
WITH categories(wind_category, low, high) AS (
    VALUES ('Calm (<1 m/s)', '-inf'::DOUBLE, 1), ('Light (1-2 m/s)', 1, 2),
        ('Moderate (2-4 m/s)', 2, 4), ('Strong (>4 m/s)', 4, 'inf'::DOUBLE)
)
SELECT wind_category, round(avg(100 * pm25)) / 100 AS avg_pm25, count(pm25) AS readings
FROM decimal_readings JOIN categories ON ws >= low AND ws < high
GROUP BY ALL HAVING readings > 0
