-- uses: records
SELECT session_id, epoch_ms(max(ts)) // 1000 - epoch_ms(min(ts)) // 1000 AS duration_sec
FROM records
WHERE session_id <> ''
GROUP BY ALL
