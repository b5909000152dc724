WITH passes AS (
    SELECT *, json_valid(coalesce(metadata, '{}')) AS accepted, max(started_at) OVER () AS now,
        started_at >= now - INTERVAL 24 HOURS AS recent
    FROM log_scans
), machines AS (
    SELECT
        log_root, now, max(started_at) AS last_pass, bool_or(recent) AS active,
        max(started_at) FILTER (accepted) AS last_accepted,
        (arg_max(coalesce(metadata, '{}'), scan_id) FILTER (accepted))::JSON AS tags
    FROM passes
    GROUP BY ALL
    HAVING NOT coalesce(bool_or(recent AND accepted), false)
)
SELECT
    log_root, if(active OR tags IS NULL, 'rejected', 'stopped') AS reason,
    last_pass::TIMESTAMP AS last_pass, (epoch_us(now) - epoch_us(m.last_pass)) / 1e6 AS silent_sec,
    last_accepted::TIMESTAMP AS last_accepted,
    (
        SELECT count(*) FROM passes AS p
        WHERE p.log_root = m.log_root AND (m.tags IS NULL OR p.started_at > m.last_accepted)
    ) AS rejected_since,
    CASE WHEN tags IS NOT NULL THEN coalesce(tags ->> '$.user', '') END AS user_name,
    CASE WHEN tags IS NOT NULL THEN coalesce(tags ->> '$.team', '') END AS team
FROM machines AS m
