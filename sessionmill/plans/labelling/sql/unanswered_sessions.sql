-- uses: asked_sessions, parse_model_replies, merge_reply_labels
SELECT
    batch_id, session_id,
    CASE
        WHEN batch_id IN (SELECT batch_id FROM parse_model_replies) THEN 'omitted'
        WHEN batch_id IN (SELECT batch_id FROM model_replies) THEN 'unusable_reply'
        ELSE 'no_reply'
    END AS reason
FROM asked_sessions
ANTI JOIN merge_reply_labels USING (session_id)
WHERE session_id <> ''
