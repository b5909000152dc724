-- uses: merged_records
SELECT session_id, ts_text, uuid, path, type, team, output_tokens, action FROM merged_records
