-- uses: load_classification, parse_model_replies
WITH fresh AS (
    SELECT * EXCLUDE (reply_id, line_pos, batch_id, in_batch)
    FROM parse_model_replies
    WHERE in_batch
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY reply_id DESC, line_pos DESC) = 1
)
SELECT *, 'kept' AS action FROM load_classification ANTI JOIN fresh USING (session_id)
UNION ALL
SELECT *, 'inserted' FROM fresh ANTI JOIN load_classification USING (session_id)
UNION ALL
SELECT *, 'replaced' FROM fresh SEMI JOIN load_classification USING (session_id)
