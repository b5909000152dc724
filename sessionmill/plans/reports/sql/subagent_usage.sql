-- uses: calls
SELECT subagent_type AS subagent, prompt[:100] AS prompt_preview, count(*) AS times
FROM calls
WHERE tool = 'Task'
GROUP BY ALL
ORDER BY times DESC, subagent, prompt_preview
LIMIT 30
