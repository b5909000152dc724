-- The stored records after the loaded lines have been merged in.
-- uses: records, loaded_lines
SELECT
    *,
    CASE
        WHEN load_no IS NULL THEN 'kept'
        WHEN count(load_no) OVER same = count(*) OVER same THEN 'inserted'
        ELSE 'replaced'
    END AS action
FROM (
    SELECT *, coalesce(data ->> '$.timestamp', '') AS ts_text FROM records
    UNION ALL BY NAME
    FROM loaded_lines
)
WINDOW same AS (PARTITION BY identity)
QUALIFY load_no IS NOT DISTINCT FROM max(load_no) OVER same
