-- uses: calls
SELECT file_path AS file, tool, count(*) AS times
FROM calls
WHERE tool IN ('Read', 'Edit', 'Write')
GROUP BY ALL
ORDER BY times DESC, file, tool
LIMIT 30
