-- uses: messages
SELECT
    session_id,
    row_number() OVER (PARTITION BY session_id ORDER BY ts, uuid, insert_no) AS seq,
    type AS role, ts, text,
    [coalesce(item ->> '$.name', '') FOR item IN content IF (item ->> '$.type') = 'tool_use']
        AS tools
FROM messages
WHERE session_id <> ''
