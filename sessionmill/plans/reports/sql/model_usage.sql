-- uses: model_answers
SELECT
    model,
    count(*) AS messages,
    sum(COLUMNS(['input_tokens', 'output_tokens', 'cache_read', 'cache_creation']))::BIGINT,
    count(DISTINCT session_id) AS sessions
FROM model_answers
GROUP BY model
ORDER BY messages DESC, model
