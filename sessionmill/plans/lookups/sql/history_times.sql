-- uses: records
SELECT
    insert_no, coalesce(data ->> '$.timestamp', '') AS ts_text, date_trunc('second', ts) AS typed_at
FROM records
WHERE ends_with(path, '/history.jsonl')
