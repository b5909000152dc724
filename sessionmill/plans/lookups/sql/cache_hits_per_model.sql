-- uses: model_answers
SELECT model, if(cached > 0, round_even(1000 * hits / cached, 0) / 10, 0) AS cache_hit_pct
FROM (
    SELECT model, sum(cache_read) AS hits, sum(cache_read + cache_creation) AS cached
    FROM model_answers
    GROUP BY ALL
)
