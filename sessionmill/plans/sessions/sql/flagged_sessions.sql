-- uses: records, load_classification
WITH verdicts AS (
    SELECT
        session_id,
        unnest(['remarkable', 'user_corrected_agent', 'agent_was_right', 'sensitive_info']) AS flag,
        unnest([remarkable, user_corrected_agent, agent_was_right, sensitive_info]) AS raised,
        unnest([remarkable_reason, correction_detail, agent_right_detail, sensitive_detail])
            AS detail
    FROM load_classification
),
owners AS (
    SELECT session_id, user_name, team, project, max(ts) OVER same AS last_seen
    FROM records
    WHERE session_id <> ''
    WINDOW same AS (PARTITION BY session_id)
    QUALIFY insert_no = max(insert_no) OVER same
)
SELECT * EXCLUDE (raised) FROM verdicts JOIN owners USING (session_id) WHERE raised
