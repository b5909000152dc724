-- uses: records
SELECT entry.insert_no, typed.session_id, abs(epoch_ms(typed.ts) - epoch_ms(entry.ts)) AS gap_ms
FROM records AS entry
LEFT JOIN (FROM records WHERE type = 'user' AND session_id <> '' AND text <> '') AS typed
    ON typed.user_name = entry.user_name AND typed.text = entry.display
    AND typed.ts BETWEEN entry.ts - INTERVAL 60 SECOND AND entry.ts + INTERVAL 60 SECOND
WHERE ends_with(entry.path, '/history.jsonl')
QUALIFY row_number() OVER (PARTITION BY entry.insert_no ORDER BY gap_ms, typed.session_id) = 1
