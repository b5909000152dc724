-- uses: records
SELECT
    user_name,
    sum(COLUMNS(['input_tokens', 'output_tokens', 'cache_read', 'cache_creation']))::BIGINT
FROM records
WHERE type = 'assistant'
GROUP BY ALL
