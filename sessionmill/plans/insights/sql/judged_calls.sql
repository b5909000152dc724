-- The agent's tool calls, with whether any result is an error; null without a result.
-- uses: calls, results
SELECT *
FROM calls
LEFT JOIN (
    SELECT session_id, call_id, bool_or(is_error) AS failed
    FROM results
    WHERE call_id <> ''
    GROUP BY ALL
) USING (session_id, call_id)
