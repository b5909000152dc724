-- uses: records
SELECT insert_no, session_id, ts, path FROM records WHERE ends_with(path, 'history.jsonl')
