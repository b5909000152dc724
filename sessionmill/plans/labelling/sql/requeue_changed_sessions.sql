-- uses: build_digests, merged_records, load_classification
WITH spoken AS (
    SELECT session_id, type, ts, uuid, load_no, insert_no, CASE
        WHEN json_type(data, '$.message.content') = 'VARCHAR' THEN data ->> '$.message.content'
        ELSE array_to_string([
            item ->> '$.text' FOR item IN json_extract(data, '$.message.content[*]')
            IF (item ->> '$.type') = 'text' AND (item ->> '$.text') <> ''
        ], e'\n')
    END AS said
    FROM merged_records
    WHERE type IN ('user', 'assistant') AND session_id <> ''
), merged AS (
    SELECT session_id,
        string_agg(type || ': ' || said, e'\n' ORDER BY ts, uuid, load_no NULLS FIRST, insert_no)
            AS talk
    FROM spoken
    WHERE said <> ''
    GROUP BY ALL
)
SELECT
    session_id,
    length(coalesce(conversation, '')) AS old_chars,
    length(coalesce(talk, '')) AS new_chars,
    new_chars > 50 AS queued,
    labels.session_id IS NOT NULL AS label_withdrawn,
    sensitive_info IS false AS was_shareable
FROM build_digests
FULL JOIN merged USING (session_id)
LEFT JOIN load_classification AS labels USING (session_id)
WHERE coalesce(conversation, '') <> coalesce(talk, '')
