-- Every path that a scan saw, with its family's place in load order; null for other files.
SELECT
    scan_id, path, log_root, started_at,
    try_cast(coalesce(metadata, '{}') AS JSON) AS tags,
    json_valid(coalesce(metadata, '{}')) AS accepted,
    CASE WHEN starts_with(path, log_root || '/') THEN path[length(log_root) + 2:] END AS rest,
    CASE
        WHEN regexp_full_match(rest, 'projects/[^/]*/[^/]*\.jsonl') THEN 1
        WHEN regexp_full_match(rest, 'projects/[^/]*/[^/]*/subagents/[^/]*\.jsonl') THEN 2
        WHEN rest = 'history.jsonl' THEN 3
    END AS family_no
FROM (SELECT scan_id, path FROM log_files UNION SELECT scan_id, path FROM log_lines)
JOIN log_scans USING (scan_id)
