-- uses: scanned_paths, checked_lines
WITH found AS (
    FROM log_files JOIN scanned_paths USING (scan_id, path) WHERE accepted AND family_no IS NOT NULL
),
seen AS (FROM checked_lines WHERE accepted)
SELECT
    scan_id,
    CASE WHEN json_valid(coalesce(metadata, '{}')) THEN 'loaded' ELSE 'rejected' END AS status,
    (SELECT count(DISTINCT family_no)::INT FROM found WHERE scan_id = scan.scan_id) AS families,
    (SELECT count(*) FROM found WHERE scan_id = scan.scan_id) AS files,
    (SELECT count(*) FROM seen WHERE scan_id = scan.scan_id AND kind = 'OBJECT') AS lines_loaded,
    (SELECT count(*) FROM seen WHERE scan_id = scan.scan_id AND kind <> 'OBJECT') AS bad_lines
FROM log_scans AS scan
