-- uses: records
SELECT version, min(ts) AS first_seen, max(ts) AS last_seen, count(DISTINCT session_id) AS sessions
FROM records
WHERE type = 'user' AND version <> ''
GROUP BY ALL
ORDER BY first_seen, version
