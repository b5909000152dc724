-- uses: build_digests, load_classification
SELECT
    session_id,
    (row_number() OVER (ORDER BY session_id) - 1) // 20 AS batch_id,
    user_msgs,
    unicode(session_id[-1]) & 1 > 0 AS remarkable,
    unicode(session_id[-1]) & 2 > 0 AS user_corrected_agent,
    unicode(session_id[-1]) & 4 > 0 AS agent_was_right,
    unicode(session_id[-1]) & 8 > 0 AS sensitive_info
FROM build_digests
ANTI JOIN load_classification USING (session_id)
WHERE length(conversation) > 50
