-- uses: blocks
SELECT
    insert_no, pos, session_id, type AS record_type, block_type, tool,
    command, description, file_path, pattern, subagent_type, prompt
FROM blocks
