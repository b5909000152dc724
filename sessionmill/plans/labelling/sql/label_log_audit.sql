-- uses: logged_labels
SELECT outcome, count(*) AS lines, min(line_no) AS first_line_no
FROM (
    SELECT
        line_no,
        CASE
            WHEN trim(line, e' \t\r') = '' THEN 'blank'
            WHEN NOT json_valid(line) THEN 'malformed'
            WHEN json_type(line) <> 'OBJECT' THEN 'malformed'
            WHEN session_id IS NULL THEN 'no_id'
            WHEN line_no < max(line_no) OVER (PARTITION BY session_id) THEN 'superseded'
            ELSE 'current'
        END AS outcome
    FROM label_log
    LEFT JOIN logged_labels USING (line_no)
)
GROUP BY ALL
