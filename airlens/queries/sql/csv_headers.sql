-- The header of each CSV file that has the required export headers.
-- uses: csv_cells
SELECT file_name, cells AS header
FROM csv_cells
WHERE line_no = 1 AND suffix(file_name, '.csv') AND list_has_all(cells, [
    'Timestamp', 'PM2.5 (µg/m³)', 'PM10 (µg/m³)', 'NO2 (µg/m³)', 'SO2 (µg/m³)', 'CO (mg/m³)',
    'Ozone (µg/m³)'])
