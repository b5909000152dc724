-- uses: calls
SELECT command AS cmd, description AS descr, count(*) AS times
FROM calls
WHERE tool = 'Bash'
GROUP BY ALL
ORDER BY times DESC, cmd, descr
LIMIT 30
