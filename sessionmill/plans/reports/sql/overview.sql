-- uses: records
SELECT
    count(*) AS total_rows,
    count(*) FILTER (type = 'user') AS user_messages,
    count(*) FILTER (type = 'assistant') AS assistant_messages,
    count(*) FILTER (type = 'progress') AS progress_updates,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT project) AS projects
FROM records
