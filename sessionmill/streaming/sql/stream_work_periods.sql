-- uses: records
WITH paused AS (
    SELECT session_id, ts, ts > lag(ts) OVER in_turn + INTERVAL 30 MINUTE AS after_pause
    FROM records
    WHERE session_id <> '' AND ts IS NOT NULL
    WINDOW in_turn AS (PARTITION BY session_id ORDER BY ts)
)
SELECT session_id, min(ts) AS started, max(ts) AS ended, count(*) AS records
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY session_id ORDER BY ts) AS stretch
    FROM paused
)
GROUP BY session_id, stretch
