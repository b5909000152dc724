-- uses: asked_sessions, parse_model_replies
SELECT *, answered = asked AS complete
FROM (
    SELECT
        batch_id,
        (SELECT count(*) FROM asked_sessions WHERE batch_id = file.batch_id AND session_id <> '')
            AS asked,
        (SELECT count(DISTINCT reply_id) FROM model_replies WHERE batch_id = file.batch_id)
            AS replies,
        (
            SELECT count(DISTINCT session_id)
            FROM parse_model_replies
            WHERE batch_id = file.batch_id AND in_batch AND session_id <> ''
        ) AS answered
    FROM prompt_files AS file
)
