-- uses: timed_turns
SELECT hour(ts)::INT AS hour, count(*) AS turns, avg(duration_ms) AS avg_ms
FROM timed_turns
GROUP BY ALL
