-- The typed readings of the CSV exports, each read by its own header.
-- uses: csv_cells, csv_headers
WITH raw AS (
    SELECT file_name, line_no,
        cells[list_position(header, 'Timestamp')] AS ts,
        cells[list_position(header, 'PM2.5 (µg/m³)')] AS pm25,
        cells[list_position(header, 'PM10 (µg/m³)')] AS pm10,
        cells[list_position(header, 'NO (µg/m³)')] AS nitric_oxide,
        cells[list_position(header, 'NO2 (µg/m³)')] AS no2,
        cells[list_position(header, 'NOx (ppb)')] AS nox,
        cells[list_position(header, 'NH3 (µg/m³)')] AS nh3,
        cells[list_position(header, 'SO2 (µg/m³)')] AS so2,
        cells[list_position(header, 'CO (mg/m³)')] AS co,
        cells[list_position(header, 'Ozone (µg/m³)')] AS ozone,
        cells[list_position(header, 'Benzene (µg/m³)')] AS benzene,
        cells[list_position(header, 'Toluene (µg/m³)')] AS toluene,
        cells[list_position(header, 'AT (°C)')] AS air_temp,
        cells[list_position(header, 'RH (%)')] AS rh,
        cells[list_position(header, 'WS (m/s)')] AS ws,
        cells[list_position(header, 'WD (deg)')] AS wd,
        cells[list_position(header, 'RF (mm)')] AS rf,
        cells[list_position(header, 'SR (W/mt2)')] AS sr,
        cells[list_position(header, 'BP (mmHg)')] AS bp
    FROM csv_cells JOIN csv_headers USING (file_name)
    WHERE line_no > 1
), typed AS (
    SELECT file_name, line_no,
    IF(regexp_full_match(
           ts, ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){1,2}(Z|[+-]\d\d:\d\d)? *')
           AND NOT prefix(trim(ts), '0000'),
       try_strptime(regexp_extract(replace(ts, 'T', ' '), '[\d-]+ [\d:]+'),
                    ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']), NULL) AS ts,
    list_filter(
        [try_cast(regexp_extract(COLUMNS(* EXCLUDE (file_name, line_no, ts)),
                                 '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)],
        lambda number: isfinite(number))[1]
    FROM raw
)
SELECT * FROM typed WHERE ts IS NOT NULL
