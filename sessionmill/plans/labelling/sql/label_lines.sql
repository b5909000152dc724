-- The label lines of the log (with no reply_id) and of the model's replies, typed.
WITH candidates AS (
    SELECT NULL AS reply_id, NULL AS batch_id, line_no, line FROM label_log
    UNION ALL
    SELECT reply_id, batch_id, generate_subscripts(lines, 1), unnest(lines)
    FROM (SELECT DISTINCT reply_id, batch_id, split(reply, e'\n') AS lines FROM model_replies)
),
members AS (
    SELECT
        reply_id, batch_id, line_no,
        label ->> '$.session_id' AS session_id,
        [
            CASE WHEN json_type(member) = 'BOOLEAN' THEN member::VARCHAR = 'true' END
            FOR member IN json_extract(label, [
                '$.remarkable', '$.user_corrected_agent', '$.agent_was_right', '$.sensitive_info'
            ])
        ] AS flags,
        [
            CASE WHEN json_type(member) = 'VARCHAR' THEN member ->> '$' ELSE '' END
            FOR member IN json_extract(label, [
                '$.remarkable_reason', '$.correction_detail', '$.agent_right_detail',
                '$.sensitive_detail'
            ])
        ] AS reasons
    FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS label FROM candidates)
    WHERE json_type(label, '$.session_id') = 'VARCHAR'
)
SELECT
    reply_id, batch_id, line_no, session_id,
    flags[1] AS remarkable, reasons[1] AS remarkable_reason,
    flags[2] AS user_corrected_agent, reasons[2] AS correction_detail,
    flags[3] AS agent_was_right, reasons[3] AS agent_right_detail,
    flags[4] AS sensitive_info, reasons[4] AS sensitive_detail
FROM members
