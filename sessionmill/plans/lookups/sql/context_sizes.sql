-- uses: model_answers
SELECT
    insert_no, session_id, ts, input_tokens + cache_read + cache_creation AS context_tokens,
    coalesce(cache_read / nullif(context_tokens, 0), 0) AS cached_share
FROM model_answers
