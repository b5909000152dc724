SELECT
    batch_id,
    regexp_extract(line, '(?s)^=== SESSION (.+) ===$', 1) AS session_id,
    unicode(session_id[-1]) & 1 > 0 AS remarkable,
    unicode(session_id[-1]) & 2 > 0 AS user_corrected_agent,
    unicode(session_id[-1]) & 4 > 0 AS agent_was_right,
    unicode(session_id[-1]) & 8 > 0 AS sensitive_info
FROM (SELECT batch_id, unnest(split(prompt, e'\n')) AS line FROM prompt_files)
WHERE session_id <> ''
