-- uses: messages
WITH dated AS (FROM messages WHERE session_id <> '' AND ts IS NOT NULL),
prompts AS (FROM dated WHERE type = 'user' AND text <> '' AND NOT by_subagent),
answers AS (
    SELECT
        owner.insert_no, output_tokens, cache_read,
        len([item FOR item IN content IF (item ->> '$.type') = 'tool_use']) AS uses
    FROM dated
    ASOF JOIN (
        SELECT session_id, ts, max(insert_no) AS insert_no FROM prompts GROUP BY ALL
    ) AS owner USING (session_id, ts)
    WHERE type = 'assistant'
)
SELECT
    insert_no, session_id, ts,
    count(uses) AS assistant_msgs,
    coalesce(sum(uses), 0)::BIGINT AS tool_calls,
    coalesce(sum(answers.output_tokens), 0)::BIGINT AS output_tokens,
    coalesce(sum(answers.cache_read), 0)::BIGINT AS cache_read
FROM prompts
LEFT JOIN answers USING (insert_no)
GROUP BY ALL
