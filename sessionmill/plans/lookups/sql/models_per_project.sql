-- uses: model_answers
SELECT project, model, count(*) AS messages, sum(output_tokens)::BIGINT AS output_tokens
FROM model_answers
GROUP BY ALL
