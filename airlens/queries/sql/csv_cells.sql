-- The cells of every line, unquoted.
SELECT file_name, line_no,
    list_transform(
        regexp_extract_all(
            IF(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) || ',',
            '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: regexp_replace(cell, '^"(.*)"$', '\1')) AS cells
FROM export_lines
