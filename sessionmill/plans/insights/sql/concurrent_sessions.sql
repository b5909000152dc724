-- uses: messages
WITH open_days AS (
    SELECT *, unnest(generate_series(started::DATE, ended::DATE, INTERVAL 1 DAY)) AS midnight
    FROM (
        SELECT session_id, min(ts) AS started, max(ts) AS ended
        FROM messages
        WHERE session_id <> '' AND ts IS NOT NULL
        GROUP BY ALL
    )
),
levels AS (
    SELECT midnight, one.session_id, greatest(one.started, midnight) AS instant, count(*) AS level
    FROM open_days AS one
    JOIN open_days AS other USING (midnight)
    WHERE instant BETWEEN other.started AND other.ended
    GROUP BY ALL
)
SELECT
    midnight::DATE AS day, count(*) AS open_sessions, max(level) AS peak_sessions,
    first(instant ORDER BY level DESC, instant) AS peak_at
FROM levels
GROUP BY ALL
