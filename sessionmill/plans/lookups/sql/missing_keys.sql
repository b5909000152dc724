-- uses: records
SELECT
    type,
    count(*) FILTER (session_id = '') AS no_session,
    count(*) FILTER (ts IS NULL) AS no_time,
    count(*) FILTER (uuid = '') AS no_uuid
FROM records
GROUP BY ALL
