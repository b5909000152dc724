-- The results of tool calls.
-- uses: blocks
SELECT
    *,
    coalesce(block ->> '$.tool_use_id', '') AS call_id,
    coalesce((block -> '$.is_error')::VARCHAR = 'true', false) AS is_error
FROM blocks
WHERE type = 'user' AND block_type = 'tool_result'
