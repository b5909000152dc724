-- Every stored row, readable or not, and every loaded line, with the fields that tie it to a session.
-- uses: loaded_lines
SELECT
    stored, item_no, path,
    coalesce(data ->> '$.sessionId', '') AS session_id,
    coalesce(data ->> '$.type', '') AS type,
    coalesce(data ->> '$.display', '') AS display,
    coalesce(tags ->> '$.user', '') AS user_name,
    data ->> '$.timestamp' AS ts_text,
    CASE
        WHEN regexp_full_match(ts_text, '\d{1,14}') THEN epoch_ms(ts_text::BIGINT)
        WHEN regexp_matches(ts_text, '^\d{4}-\d\d-\d\d')
        THEN date_trunc('millisecond', timezone('UTC', try_cast(ts_text AS TIMESTAMPTZ)))
    END AS ts,
    CASE
        WHEN json_type(data, '$.message.content') = 'VARCHAR' THEN data ->> '$.message.content'
        ELSE coalesce(array_to_string([
            item ->> '$.text' FOR item IN json_extract(data, '$.message.content[*]')
            IF (item ->> '$.type') = 'text' AND (item ->> '$.text') <> ''
        ], e'\n'), '')
    END AS text
FROM (
    SELECT
        true AS stored, insert_no AS item_no, path,
        try_cast(data AS JSON) AS data, try_cast(metadata AS JSON) AS tags
    FROM raw_records
    UNION ALL
    SELECT false, load_no, path, data, tags FROM loaded_lines
)
