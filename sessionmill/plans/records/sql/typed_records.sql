-- uses: records
SELECT
    insert_no, path, project, session_id, uuid, parent_uuid, type, subtype, git_branch, version,
    model, user_name, team, input_tokens, output_tokens, cache_read, cache_creation, duration_ms,
    ts, text
FROM records
