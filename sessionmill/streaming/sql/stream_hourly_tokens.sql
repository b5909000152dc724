-- uses: model_answers
SELECT
    date_trunc('hour', ts) AS hour_start, model, count(*) AS messages,
    sum(COLUMNS(['input_tokens', 'output_tokens', 'cache_read', 'cache_creation']))::BIGINT
FROM model_answers
WHERE ts IS NOT NULL
GROUP BY ALL
