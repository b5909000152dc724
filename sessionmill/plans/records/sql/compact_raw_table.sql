-- uses: keyed_rows
SELECT insert_no, path, session_id, ts_text, uuid, count(*) OVER same AS copies
FROM keyed_rows
WINDOW same AS (PARTITION BY identity)
QUALIFY insert_no = max(insert_no) OVER same
