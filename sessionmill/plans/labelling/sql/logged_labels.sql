-- Every label line of the log.
-- uses: label_lines
SELECT * EXCLUDE (reply_id, batch_id) FROM label_lines WHERE reply_id IS NULL
