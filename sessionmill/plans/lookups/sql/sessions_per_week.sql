-- uses: records
SELECT date_trunc('week', ts)::DATE AS week, count(DISTINCT session_id) AS sessions
FROM records
WHERE session_id <> '' AND ts IS NOT NULL
GROUP BY ALL
