-- uses: scanned_paths
SELECT scan_id, path, coalesce(['session', 'subagent', 'history'][family_no], 'ignored') AS family
FROM log_files
JOIN scanned_paths USING (scan_id, path)
