-- uses: messages
SELECT
    hour(ts)::INT AS hour,
    count(*) FILTER (type = 'user') AS user_msgs,
    count(*) FILTER (type = 'assistant') AS assistant_msgs
FROM messages
GROUP BY ALL
ORDER BY ALL
