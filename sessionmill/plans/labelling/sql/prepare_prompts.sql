-- uses: pending_digests
SELECT
    place // 20 AS batch_id,
    list(session_id ORDER BY place) AS session_ids,
    string_agg(entry, '' ORDER BY place) AS body
FROM pending_digests
GROUP BY ALL
