-- uses: records
SELECT
    date_trunc('week', ts)::DATE AS week,
    sum(COLUMNS(['input_tokens', 'output_tokens', 'cache_read', 'cache_creation']))::BIGINT
FROM records
WHERE type = 'assistant'
GROUP BY ALL
ORDER BY ALL
