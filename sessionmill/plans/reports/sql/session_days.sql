-- The messages summed per session, project and day.
-- uses: messages
SELECT
    session_id, project, ts::DATE AS day,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    count(*) FILTER (type = 'user') AS asked,
    count(*) FILTER (type = 'assistant') AS answered,
    sum(output_tokens) AS written
FROM messages
GROUP BY ALL
