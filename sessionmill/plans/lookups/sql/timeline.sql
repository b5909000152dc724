-- uses: records
SELECT insert_no, session_id, ts, type FROM records ORDER BY session_id, ts, uuid, insert_no
