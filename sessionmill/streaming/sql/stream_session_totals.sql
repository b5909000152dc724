-- uses: messages
SELECT
    session_id, min(ts) AS started, max(ts) AS ended,
    count(*) FILTER (type = 'user') AS user_msgs,
    count(*) FILTER (type = 'assistant') AS assistant_msgs,
    sum(output_tokens)::BIGINT AS output_tokens,
    last(git_branch ORDER BY ts, insert_no) FILTER (ts IS NOT NULL AND git_branch <> '')
        AS last_branch
FROM messages
WHERE session_id <> ''
GROUP BY ALL
