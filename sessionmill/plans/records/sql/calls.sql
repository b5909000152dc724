-- The agent's tool calls.
-- uses: blocks
SELECT *, coalesce(block ->> '$.id', '') AS call_id
FROM blocks
WHERE type = 'assistant' AND block_type = 'tool_use'
