-- uses: calls, results
SELECT
    tool AS tool_name,
    count(*) AS calls,
    count(*) FILTER (answers > 0) AS answered,
    count(*) FILTER (errors > 0) AS failed,
    avg(wait) FILTER (wait >= 0) AS avg_wait_ms,
    max(wait) FILTER (wait >= 0) AS max_wait_ms
FROM (
    SELECT
        c.insert_no, c.pos, c.tool,
        count(r.call_id) AS answers,
        count(*) FILTER (r.is_error) AS errors,
        min(epoch_ms(r.ts) - epoch_ms(c.ts)) AS wait
    FROM calls AS c
    LEFT JOIN results AS r ON r.session_id = c.session_id AND r.call_id = nullif(c.call_id, '')
    GROUP BY ALL
)
GROUP BY ALL
