-- uses: records
SELECT
    session_id, project, ts,
    CASE json_type(data, '$.message.content')
        WHEN 'VARCHAR' THEN text
        WHEN 'NULL' THEN ''
        ELSE json_normalize(data -> '$.message.content')
    END[:150] AS question
FROM records
WHERE type = 'user' AND parent_uuid = '' AND question <> ''
ORDER BY ts DESC, session_id, project, question
LIMIT 30
