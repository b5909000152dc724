-- uses: calls
SELECT pattern, count(*) AS times, count(DISTINCT session_id) AS sessions
FROM calls
WHERE tool = 'Grep'
GROUP BY ALL
ORDER BY times DESC, pattern
LIMIT 30
