-- The lines of log files that are not blank, with the kind of JSON value in each.
-- uses: scanned_paths
SELECT *, CASE WHEN json_valid(line) THEN json_type(line) ELSE 'malformed' END AS kind
FROM log_lines
JOIN scanned_paths USING (scan_id, path)
WHERE family_no IS NOT NULL AND trim(line, e' \t\r') <> ''
