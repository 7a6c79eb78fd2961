-- The reported pollutants with their labels and limits.
SELECT * FROM (VALUES
    ('pm25', 'PM2.5 (µg/m³)', 60::DOUBLE), ('pm10', 'PM10 (µg/m³)', 100), ('no2', 'NO₂ (µg/m³)', 80),
    ('so2', 'SO₂ (µg/m³)', 80), ('co', 'CO (mg/m³)', 2), ('ozone', 'Ozone (µg/m³)', 100),
    ('nitric_oxide', 'NO (µg/m³)', NULL), ('nh3', 'NH₃ (µg/m³)', NULL)
) AS limits(pollutant, label, limit_value)
