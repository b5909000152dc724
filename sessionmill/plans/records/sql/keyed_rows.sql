-- The raw rows that hold a JSON object, with their key and identity.
SELECT
    *,
    coalesce(data ->> '$.sessionId', '') AS session_id,
    coalesce(data ->> '$.timestamp', '') AS ts_text,
    coalesce(data ->> '$.uuid', '') AS uuid,
    CASE
        WHEN session_id || ts_text || uuid = '' THEN [path, trim(data, e' \t\r\n')]
        ELSE [session_id, ts_text, uuid]
    END AS identity
FROM (SELECT * REPLACE (CASE WHEN json_valid(data) THEN data END AS data) FROM raw_records)
WHERE json_type(data) = 'OBJECT'
