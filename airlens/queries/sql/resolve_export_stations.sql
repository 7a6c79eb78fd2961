-- The site and the station that each export's file name stands for.
WITH stems AS (
    SELECT file_name, regexp_replace(file_name, '\.[^.]*$', '') AS stem,
        coalesce(nullif(regexp_extract(stem, 'site_[0-9]+'), ''), 'unknown') AS site_id
    FROM (SELECT file_name FROM export_rows UNION SELECT file_name FROM export_lines)
)
SELECT file_name, site_id,
    coalesce(
        r.station_name,
        trim(replace(replace(string_split(stem, site_id || '_')[-1], '_Velmora', ''), '_', ' '),
             ' ')
    ) AS station_name,
    r.station_name IS NOT NULL AS registered
FROM stems LEFT JOIN station_registry AS r USING (site_id)
