-- uses: label_lines, asked_sessions
SELECT
    reply_id,
    line_no::INT AS line_pos,
    answer.* EXCLUDE (reply_id, line_no),
    asked.batch_id IS NOT NULL AS in_batch
FROM label_lines AS answer
LEFT JOIN asked_sessions AS asked
    ON asked.batch_id = answer.batch_id AND asked.session_id = answer.session_id
WHERE reply_id IS NOT NULL
