-- uses: messages, judged_calls
WITH logs AS (
    SELECT
        session_id, path, min(ts) AS started, max(ts) AS ended,
        sum(output_tokens)::BIGINT AS output_tokens,
        first({'text': text, 'ts': ts} ORDER BY ts, uuid, insert_no)
            FILTER (type = 'user' AND text <> '' AND ts IS NOT NULL) AS brief
    FROM messages
    WHERE session_id <> '' AND by_subagent
    GROUP BY ALL
)
SELECT
    l.session_id, l.path, started, ended,
    (SELECT count(*) FROM judged_calls AS o WHERE (o.session_id, o.path) = (l.session_id, l.path))
        AS tool_calls,
    l.output_tokens, c.call_id, c.subagent_type,
    CASE WHEN c.call_id IS NOT NULL THEN coalesce(c.failed, false) END AS failed
FROM logs AS l
LEFT JOIN (FROM judged_calls WHERE tool = 'Task' AND ts IS NOT NULL) AS c
    ON c.session_id = l.session_id AND c.prompt = l.brief.text AND c.path <> l.path
QUALIFY row_number() OVER (
    PARTITION BY l.session_id, l.path
    ORDER BY abs(epoch_ms(c.ts) - epoch_ms(l.brief.ts)), c.insert_no DESC, c.pos
) = 1
