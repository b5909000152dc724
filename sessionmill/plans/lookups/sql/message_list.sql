-- uses: messages
SELECT insert_no, session_id, ts, type, text FROM messages
