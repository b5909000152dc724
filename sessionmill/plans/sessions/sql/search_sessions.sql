-- uses: messages
SELECT
    session_id,
    count(*) FILTER (type = 'user') AS user_hits,
    count(*) FILTER (type = 'assistant') AS assistant_hits,
    min(ts) AS first_hit, max(ts) AS last_hit
FROM messages
WHERE session_id <> '' AND contains(translate(text, 'ROLBACK', 'rolback'), 'roll back')
GROUP BY ALL
