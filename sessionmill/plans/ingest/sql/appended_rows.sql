-- uses: loaded_lines
SELECT scan_id, path, line_no, line AS data, coalesce(metadata, '{}') AS metadata
FROM loaded_lines
JOIN log_scans USING (scan_id)
