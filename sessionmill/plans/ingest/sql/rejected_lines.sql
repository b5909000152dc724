-- uses: checked_lines
SELECT
    scan_id, path, line_no, line,
    CASE WHEN kind = 'malformed' THEN kind ELSE 'not_object' END AS reason,
    EXISTS (
        FROM checked_lines AS later
        WHERE later.path = bad.path AND later.line_no = bad.line_no
            AND later.scan_id > bad.scan_id AND later.kind = 'OBJECT'
    ) AS repaired
FROM checked_lines AS bad
WHERE kind <> 'OBJECT'
