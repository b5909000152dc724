-- uses: thread_nodes
WITH RECURSIVE spoken AS (
    FROM thread_nodes WHERE type IN ('user', 'assistant') AND root_uuid IS NOT NULL
),
ascent (session_id, insert_no, parent_uuid) AS (
    SELECT session_id, insert_no, parent_uuid
    FROM spoken
    WINDOW thread AS (PARTITION BY session_id, root_uuid ORDER BY ts DESC, insert_no DESC)
    QUALIFY row_number() OVER thread = 1
    UNION ALL
    SELECT parent.session_id, parent.insert_no, parent.parent_uuid
    FROM ascent
    JOIN thread_nodes AS parent
        ON parent.session_id = ascent.session_id AND parent.uuid = ascent.parent_uuid
)
SELECT
    session_id,
    count(DISTINCT root_uuid) AS threads,
    count(*) FILTER (live) AS live_msgs,
    count(*) FILTER (NOT live) AS abandoned_msgs,
    coalesce(sum(output_tokens) FILTER (NOT live), 0)::BIGINT AS abandoned_tokens
FROM (SELECT *, insert_no IN (SELECT insert_no FROM ascent) AS live FROM spoken)
GROUP BY ALL
