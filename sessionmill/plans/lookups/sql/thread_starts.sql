-- uses: records
SELECT insert_no, session_id, ts, uuid, type FROM records WHERE uuid <> '' AND parent_uuid = ''
