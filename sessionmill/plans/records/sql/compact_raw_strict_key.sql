-- uses: keyed_rows
SELECT
    session_id, ts_text, uuid, insert_no, path,
    coalesce(data ->> '$.type', '') AS type,
    count(*) OVER same AS copies,
    count(DISTINCT path) OVER same AS files
FROM keyed_rows
WINDOW same AS (PARTITION BY session_id, ts_text, uuid)
QUALIFY insert_no = max(insert_no) OVER same
