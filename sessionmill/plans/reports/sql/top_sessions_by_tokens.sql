-- uses: session_days
SELECT
    session_id, project, sum(asked)::BIGINT AS user_msgs, sum(answered)::BIGINT AS assistant_msgs,
    sum(written)::BIGINT AS output_tokens
FROM session_days
GROUP BY ALL
ORDER BY output_tokens DESC, session_id, project
LIMIT 20
