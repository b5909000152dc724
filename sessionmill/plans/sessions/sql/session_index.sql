-- uses: messages, load_classification
SELECT sessions.*, remarkable, user_corrected_agent, agent_was_right, sensitive_info
FROM (
    SELECT
        session_id, min(project) AS project, min(ts) AS started, max(ts) AS ended,
        count(*) FILTER (type = 'user') AS user_msgs,
        count(*) FILTER (type = 'assistant') AS assistant_msgs,
        sum(output_tokens)::BIGINT AS output_tokens,
        first(text[:150] ORDER BY ts, uuid, insert_no) FILTER (type = 'user' AND text <> '')
            AS question
    FROM messages
    WHERE session_id <> ''
    GROUP BY ALL
) AS sessions
LEFT JOIN load_classification USING (session_id)
