-- uses: session_days
SELECT
    session_id, project, min(first_ts) AS started, max(last_ts) AS ended,
    epoch_ms(ended) // 1000 - epoch_ms(started) // 1000 AS duration_sec,
    sum(asked)::BIGINT AS user_msgs, sum(answered)::BIGINT AS assistant_msgs,
    sum(written)::BIGINT AS output_tokens
FROM session_days
GROUP BY session_id, project
ORDER BY duration_sec DESC, session_id, project
LIMIT 20
