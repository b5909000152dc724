-- uses: calls, results
SELECT session_id, uuid, ts, call_id, tool AS tool_name
FROM calls AS c
WHERE session_id <> '' AND ts IS NOT NULL AND call_id <> '' AND NOT EXISTS (
    FROM results AS r
    WHERE r.session_id = c.session_id AND r.call_id = c.call_id
        AND r.ts BETWEEN c.ts AND c.ts + INTERVAL 10 MINUTE
)
