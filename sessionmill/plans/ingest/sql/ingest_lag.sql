-- uses: keyed_rows, loaded_lines
SELECT
    log_root, count(*) AS records, avg(waited) AS avg_lag_sec, max(waited) AS max_lag_sec,
    count(*) FILTER (waited > 600) AS late_records
FROM (
    SELECT log_root, (epoch_us(started_at) - epoch_us(ts)) / 1000000 AS waited
    FROM loaded_lines
    ANTI JOIN keyed_rows USING (session_id, ts_text, uuid)
    WHERE ts IS NOT NULL
    QUALIFY load_no = min(load_no) OVER (PARTITION BY session_id, ts_text, uuid)
)
GROUP BY ALL
