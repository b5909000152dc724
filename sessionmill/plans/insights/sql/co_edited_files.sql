-- uses: calls
WITH changed AS (
    SELECT session_id, file_path, count(*) OVER (PARTITION BY file_path) AS editors
    FROM calls
    WHERE tool IN ('Edit', 'Write') AND session_id <> '' AND file_path <> ''
    GROUP BY session_id, file_path
)
SELECT
    a.file_path AS file_a, b.file_path AS file_b, count(*) AS sessions,
    sessions / (a.editors + b.editors - sessions) AS overlap
FROM changed AS a
JOIN changed AS b ON a.session_id = b.session_id AND a.file_path < b.file_path
GROUP BY a.file_path, b.file_path, a.editors, b.editors
HAVING sessions >= 2
