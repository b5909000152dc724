-- uses: records
SELECT
    CASE grouping(team, user_name) WHEN 0 THEN 'user' WHEN 1 THEN 'team' ELSE 'all' END AS level,
    team, user_name,
    count(*) AS messages,
    count(DISTINCT nullif(session_id, '')) AS sessions,
    coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens,
    coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens,
    coalesce(sum(cache_read), 0)::BIGINT AS cache_read,
    coalesce(sum(cache_creation), 0)::BIGINT AS cache_creation
FROM records
WHERE type = 'assistant'
GROUP BY ROLLUP (team, user_name)
