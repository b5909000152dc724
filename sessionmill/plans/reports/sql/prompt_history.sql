-- uses: records
SELECT date_trunc('second', ts) AS ts, coalesce(data ->> '$.project', '') AS project,
    display[:200] AS prompt
FROM records
WHERE ends_with(path, 'history.jsonl')
ORDER BY 1 DESC, 2, 3
LIMIT 20
