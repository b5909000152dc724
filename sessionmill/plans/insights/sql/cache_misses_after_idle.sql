-- uses: records
SELECT
    model,
    CASE
        WHEN idle IS NULL THEN 'first'
        WHEN idle < 60000 THEN 'under_1m'
        WHEN idle < 300000 THEN '1m_to_5m'
        WHEN idle < 3600000 THEN '5m_to_1h'
        ELSE '1h_or_more'
    END AS pause,
    count(*) AS turns,
    count(*) FILTER (cache_read = 0 AND cache_creation > 0) AS misses,
    sum(cache_read)::BIGINT AS cache_read,
    sum(cache_creation)::BIGINT AS cache_creation,
    sum(recreated)::BIGINT AS recreated_tokens,
    avg(recreated) AS avg_recreated
FROM (
    SELECT
        model, cache_read, cache_creation,
        epoch_ms(ts) - lag(epoch_ms(ts)) OVER thread AS idle,
        coalesce(lag(cache_read + cache_creation) OVER thread - cache_read, 0) AS lost,
        greatest(least(lost, cache_creation), 0) AS recreated
    FROM records
    WHERE type = 'assistant' AND session_id <> '' AND ts IS NOT NULL
        AND model NOT IN ('', '<synthetic>')
    WINDOW thread AS (PARTITION BY session_id, path, model ORDER BY ts, uuid, insert_no)
)
GROUP BY ALL
