-- Per export: its rows, those that would be dropped, and its PM2.5 availability.
-- uses: typed_export_rows
SELECT file_name, count(*) AS raw_rows, count(*) - count(ts) AS dropped, count(ts) AS kept,
    count(pm25) FILTER (ts IS NOT NULL) AS pm25_valid,
    100 * pm25_valid / nullif(kept, 0) AS pm25_pct
FROM typed_export_rows GROUP BY file_name
