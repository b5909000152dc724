-- uses: model_answers
SELECT version, avg(output_tokens) AS avg_output FROM model_answers GROUP BY ALL
