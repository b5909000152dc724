-- The log lines that hold one record, typed and numbered in load order.
-- uses: checked_lines
SELECT
    *,
    row_number() OVER (ORDER BY scan_id, family_no, path, line_no) AS load_no,
    coalesce(data ->> '$.sessionId', '') AS session_id,
    coalesce(data ->> '$.timestamp', '') AS ts_text,
    coalesce(data ->> '$.uuid', '') AS uuid,
    CASE
        WHEN session_id || ts_text || uuid = '' THEN [path, trim(line, e' \t\r\n')]
        ELSE [session_id, ts_text, uuid]
    END AS identity,
    coalesce(data ->> '$.type', '') AS type,
    coalesce(tags ->> '$.user', '') AS user_name,
    coalesce(tags ->> '$.team', '') AS team,
    coalesce(
        try_cast(regexp_extract(data ->> '$.message.usage.output_tokens', '^-?\d+$') AS BIGINT), 0
    ) AS output_tokens,
    CASE
        WHEN regexp_full_match(ts_text, '\d{1,14}') THEN epoch_ms(ts_text::BIGINT)
        WHEN regexp_matches(ts_text, '^\d{4}-\d\d-\d\d')
        THEN date_trunc('millisecond', timezone('UTC', try_cast(ts_text AS TIMESTAMPTZ)))
    END AS ts
FROM (SELECT *, try_cast(line AS JSON) AS data FROM checked_lines WHERE kind = 'OBJECT')
