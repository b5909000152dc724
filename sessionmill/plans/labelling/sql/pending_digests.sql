-- The digests that still need a label, with their place and their text in a prompt.
-- uses: logged_labels
SELECT
    *,
    row_number() OVER (ORDER BY digest_no) - 1 AS place,
    concat(
        '=== SESSION ', session_id, e' ===\nProject: ', project, e'\n',
        'Summary: ' || nullif(summary, '') || e'\n',
        'User messages: ', user_msgs, e'\n', conversation, e'\n\n'
    ) AS entry
FROM session_digests
ANTI JOIN logged_labels USING (session_id)
WHERE length(conversation) > 50
