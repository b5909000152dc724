-- uses: compact_raw_table
SELECT insert_no, session_id, ts_text, uuid FROM compact_raw_table
