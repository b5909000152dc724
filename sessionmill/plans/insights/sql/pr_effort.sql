-- uses: records, messages
WITH links AS (
    SELECT pr_repo AS repo, pr_number AS pr, session_id, min(ts) AS linked
    FROM records
    WHERE type = 'pr-link' AND session_id <> '' AND pr_repo <> '' AND pr_number > 0
    GROUP BY ALL
)
SELECT
    repo, pr, min(linked) AS first_linked, count(DISTINCT session_id) AS sessions,
    count(*) FILTER (type = 'user') AS user_msgs,
    coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens
FROM links
LEFT JOIN messages USING (session_id)
GROUP BY ALL
