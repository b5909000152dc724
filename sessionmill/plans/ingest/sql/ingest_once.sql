-- uses: loaded_lines
SELECT scan_id, path, session_id, ts_text, uuid, type, user_name, team FROM loaded_lines
