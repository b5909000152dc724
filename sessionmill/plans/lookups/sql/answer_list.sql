-- uses: model_answers
SELECT insert_no, session_id, ts, model, output_tokens FROM model_answers
