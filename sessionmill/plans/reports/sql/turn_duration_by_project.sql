-- uses: timed_turns
SELECT
    project, avg(duration_ms) / 1000 AS avg_sec, max(duration_ms) / 1000 AS max_sec,
    count(*) AS turns
FROM timed_turns
GROUP BY ALL
ORDER BY avg_sec DESC, project
