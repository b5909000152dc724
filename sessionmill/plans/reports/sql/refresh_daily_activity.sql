-- uses: merged_records, loaded_lines
SELECT *, EXISTS (FROM loaded_lines WHERE ts::DATE IS NOT DISTINCT FROM day) AS touched
FROM (
    SELECT
        ts::DATE AS day,
        count(*) FILTER (type = 'user') AS user_msgs,
        count(*) FILTER (type = 'assistant') AS assistant_msgs,
        count(DISTINCT session_id) AS sessions,
        sum(output_tokens)::BIGINT AS output_tokens
    FROM merged_records
    WHERE type IN ('user', 'assistant')
    GROUP BY ALL
)
