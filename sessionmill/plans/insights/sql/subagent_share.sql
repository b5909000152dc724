-- uses: records
SELECT
    project,
    count(DISTINCT path) FILTER (by_subagent) AS subagent_files,
    coalesce(sum(output_tokens) FILTER (NOT by_subagent), 0)::BIGINT AS main_tokens,
    coalesce(sum(output_tokens) FILTER (by_subagent), 0)::BIGINT AS subagent_tokens,
    coalesce(subagent_tokens / nullif(main_tokens + subagent_tokens, 0), 0) AS subagent_share
FROM records
WHERE type = 'assistant'
GROUP BY project
