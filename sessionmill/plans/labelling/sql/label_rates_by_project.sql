-- uses: load_classification
SELECT
    project,
    count(*) AS sessions,
    count(label.session_id) AS labelled,
    count(*) FILTER (label.remarkable) AS remarkable,
    count(*) FILTER (label.user_corrected_agent) AS user_corrected_agent,
    count(*) FILTER (label.agent_was_right) AS agent_was_right,
    count(*) FILTER (label.sensitive_info) AS sensitive_info,
    count(*) FILTER (label.user_corrected_agent) / nullif(labelled, 0) AS correction_rate
FROM (
    FROM session_digests QUALIFY digest_no = max(digest_no) OVER (PARTITION BY session_id)
) AS digest
LEFT JOIN load_classification AS label ON label.session_id = digest.session_id
GROUP BY project
