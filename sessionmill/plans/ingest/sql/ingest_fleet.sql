-- uses: loaded_lines
SELECT
    log_root, user_name, team, count(*) AS records, count(DISTINCT path) AS files,
    count(DISTINCT nullif(session_id, '')) AS sessions,
    sum(output_tokens)::BIGINT AS output_tokens, max(ts) AS last_ts
FROM (
    FROM loaded_lines
    JOIN (
        SELECT scan_id, row_number() OVER (PARTITION BY log_root ORDER BY scan_id) AS nth
        FROM log_scans
    ) USING (scan_id)
    QUALIFY row_number() OVER (PARTITION BY identity ORDER BY nth DESC, load_no DESC) = 1
)
GROUP BY ALL
