-- uses: loaded_lines
SELECT session_id, ts_text, uuid, path, scan_id, type, user_name, team, output_tokens
FROM loaded_lines
QUALIFY load_no = max(load_no) OVER (PARTITION BY identity)
