SELECT
    scan_id, path, line_no,
    CASE
        WHEN NOT json_valid(line) THEN 'malformed'
        WHEN json_type(line) <> 'OBJECT' THEN 'not_object'
    END AS fault
FROM log_lines
WHERE trim(line, e' \t\r') <> ''
