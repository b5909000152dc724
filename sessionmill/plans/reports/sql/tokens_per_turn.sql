-- uses: model_answers
SELECT
    model, count(*) AS turns, avg(output_tokens) AS avg_output, avg(input_tokens) AS avg_input,
    max(output_tokens) AS max_output, avg(cache_read) AS avg_cache_read
FROM model_answers
GROUP BY ALL
