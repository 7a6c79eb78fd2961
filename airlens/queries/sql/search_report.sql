-- The statistics of one winter's PM2.5 at the supersite.
SELECT count(*) AS records, avg(pm25) AS mean_value, max(pm25) AS max_value, min(pm25) AS min_value,
    quantile_cont(pm25, 0.95) AS p95, 60::DOUBLE AS limit_value,
    100 * avg((pm25 > 60)::INTEGER) AS exceed_pct, max(pm25) <= 60 AS compliant,
    'velmora_pm25_2024-10-01_2025-02-28.csv' AS export_name,
    count(DISTINCT date_trunc('hour', ts)) AS exported_rows
FROM measurements JOIN stations USING (station_id)
WHERE station_name = 'Central Supersite' AND pm25 IS NOT NULL
    AND ts::DATE BETWEEN '2024-10-01' AND '2025-02-28'
