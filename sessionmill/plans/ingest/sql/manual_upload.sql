-- uses: valid_lines
SELECT log_root, path, count(*) AS rows_loaded, count(DISTINCT nullif(session_id, '')) AS sessions
FROM valid_lines
WHERE family_no <> 2 AND scan_id IN (SELECT max(scan_id) FROM log_scans GROUP BY log_root)
GROUP BY ALL
