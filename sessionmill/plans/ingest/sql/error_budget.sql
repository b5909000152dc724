-- uses: checked_lines
SELECT
    scan_id, path, count(*) AS lines, count(*) FILTER (kind <> 'OBJECT') AS bad,
    bad * 10 > lines AS over_budget
FROM checked_lines
GROUP BY scan_id, path
