-- uses: records
SELECT
    day, hits AS cache_read, misses AS cache_created,
    CASE WHEN hits + misses > 0 THEN round_even(1000 * hits / (hits + misses), 0) / 10 ELSE 0 END
        AS cache_hit_pct
FROM (
    SELECT ts::DATE AS day, sum(cache_read)::BIGINT AS hits, sum(cache_creation)::BIGINT AS misses
    FROM records
    WHERE type = 'assistant'
    GROUP BY ALL
)
ORDER BY day
