-- Every export row with its cells typed; what is unreadable is null.
SELECT file_name, row_no,
    IF(regexp_full_match(
           ts, ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){1,2}(Z|[+-]\d\d:\d\d)? *')
           AND NOT prefix(trim(ts), '0000'),
       try_strptime(regexp_extract(replace(ts, 'T', ' '), '[\d-]+ [\d:]+'),
                    ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']), NULL) AS ts,
    list_filter(
        [try_cast(regexp_extract(COLUMNS(* EXCLUDE (file_name, row_no, ts, remarks)),
                                 '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)],
        lambda number: isfinite(number))[1]
FROM export_rows
