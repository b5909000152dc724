-- uses: judged_calls
WITH keyed AS (
    SELECT *, (
        SELECT list([fullkey, type, atom ->> '$'] ORDER BY fullkey)
        FROM json_tree(coalesce(block -> '$.input', 'null'))
        WHERE NOT regexp_matches(fullkey, '^\$\.description($|[.\[])')
    ) AS input
    FROM judged_calls
    WHERE session_id <> '' AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (failed IS NOT true) OVER (
        PARTITION BY session_id, path, tool, input ORDER BY ts, uuid, insert_no, pos
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS run
    FROM keyed
), marked AS (
    SELECT *, pos = min(pos) OVER (PARTITION BY insert_no, tool, input, run) AS counts FROM numbered
)
SELECT
    first(insert_no ORDER BY ts, uuid, insert_no) AS insert_no,
    first(pos ORDER BY ts, uuid, insert_no, pos) AS pos,
    session_id, tool AS tool_name, min(ts) AS started, max(ts) AS ended, count(*) AS attempts,
    CASE last(failed ORDER BY ts, uuid, insert_no, pos)
        WHEN true THEN 'failed' WHEN false THEN 'recovered' ELSE 'unanswered'
    END AS outcome,
    sum(input_tokens) FILTER (counts)::BIGINT AS input_tokens,
    sum(output_tokens) FILTER (counts)::BIGINT AS output_tokens,
    sum(cache_read) FILTER (counts)::BIGINT AS cache_read,
    sum(cache_creation) FILTER (counts)::BIGINT AS cache_creation
FROM marked
GROUP BY session_id, path, tool, input, run
HAVING count(*) > 1
