-- All stations after those of the exports are registered.
-- uses: resolve_export_stations
SELECT station_id, station_name, city, state, source_site, false AS is_new FROM stations
UNION ALL
SELECT (SELECT coalesce(max(station_id), 0) FROM stations)
        + row_number() OVER (ORDER BY min(file_name)),
    station_name, 'Velmora', 'Ostrevane', arg_min(site_id, file_name), true
FROM resolve_export_stations
SEMI JOIN export_rows USING (file_name)
ANTI JOIN stations USING (station_name)
GROUP BY station_name
