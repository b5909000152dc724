-- uses: records, messages
WITH titles AS (
    SELECT messages.session_id, max(title.summary) AS summary
    FROM messages
    JOIN records AS title USING (path)
    WHERE title.type = 'summary' AND title.summary <> ''
    GROUP BY ALL
)
SELECT
    session_id, min(project) AS project, titles.summary,
    count(*) FILTER (type = 'user') AS user_msgs,
    coalesce(
        string_agg(type || ': ' || text, e'\n' ORDER BY ts, uuid, insert_no) FILTER (text <> ''), ''
    ) AS conversation
FROM messages
LEFT JOIN titles USING (session_id)
WHERE session_id <> ''
GROUP BY ALL
