-- uses: scanned_paths, loaded_lines
WITH passes AS (
    SELECT scan_id, lag(scan_id) OVER (PARTITION BY log_root ORDER BY scan_id) AS previous
    FROM log_scans
    WHERE json_valid(coalesce(metadata, '{}'))
),
actions AS (
    SELECT
        now.scan_id, now.path,
        CASE
            WHEN was.path IS NULL THEN 'new'
            WHEN was.modified_at <> now.modified_at OR was.size_bytes <> now.size_bytes
            THEN 'changed'
            ELSE 'unchanged'
        END AS action
    FROM log_files AS now
    JOIN scanned_paths USING (scan_id, path)
    JOIN passes USING (scan_id)
    LEFT JOIN log_files AS was ON was.scan_id = previous AND was.path = now.path
    WHERE family_no IS NOT NULL
),
taken AS (
    SELECT scan_id, path, load_no = min(load_no) OVER (PARTITION BY identity) AS is_new
    FROM loaded_lines
    JOIN actions USING (scan_id, path)
    WHERE action <> 'unchanged'
)
SELECT scan_id, path, action, count(is_new) AS lines_loaded, count(*) FILTER (is_new) AS new_records
FROM actions
LEFT JOIN taken USING (scan_id, path)
GROUP BY ALL
