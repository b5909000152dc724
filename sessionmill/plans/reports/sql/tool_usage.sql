-- uses: calls
SELECT tool AS tool_name, count(*) AS calls, count(DISTINCT session_id) AS sessions
FROM calls
GROUP BY ALL
ORDER BY count(*) DESC, tool_name
