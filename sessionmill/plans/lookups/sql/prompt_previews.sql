-- uses: records
SELECT insert_no, session_id, ts, text[:150] AS preview, length(text)::INT AS characters
FROM records
WHERE type = 'user' AND text <> '' AND NOT by_subagent
