-- uses: session_days
SELECT
    day, sum(asked)::BIGINT AS user_msgs, sum(answered)::BIGINT AS assistant_msgs,
    count(DISTINCT session_id) AS sessions, sum(written)::BIGINT AS output_tokens
FROM session_days
GROUP BY ALL
ORDER BY ALL
