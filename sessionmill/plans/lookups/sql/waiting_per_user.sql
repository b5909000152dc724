-- uses: timed_turns
SELECT
    user_name, sum(duration_ms) / 60000 AS minutes,
    count(*) FILTER (duration_ms > 60000) * 100 / count(*) AS long_turn_pct
FROM timed_turns
GROUP BY ALL
