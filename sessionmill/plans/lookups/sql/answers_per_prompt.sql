-- uses: records
SELECT
    session_id,
    coalesce(
        count(*) FILTER (type = 'assistant')
            / nullif(count(*) FILTER (type = 'user' AND text <> '' AND NOT by_subagent), 0),
        0
    ) AS answers_per_prompt
FROM records
WHERE session_id <> ''
GROUP BY ALL
