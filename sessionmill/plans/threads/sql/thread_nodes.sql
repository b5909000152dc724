-- The last record of each session and uuid, with its root and depth unless its chain is cyclic.
-- uses: records
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT session_id, uuid, parent_uuid, type, ts, insert_no, output_tokens
    FROM records
    WHERE session_id <> '' AND uuid <> ''
    QUALIFY insert_no = max(insert_no) OVER (PARTITION BY session_id, uuid)
),
descent (session_id, uuid, root_uuid, depth, status) AS (
    SELECT session_id, uuid, uuid, 0::BIGINT, if(parent_uuid = '', 'rooted', 'orphaned')
    FROM nodes AS child
    ANTI JOIN nodes AS parent
        ON parent.session_id = child.session_id AND parent.uuid = child.parent_uuid
    UNION ALL
    SELECT child.session_id, child.uuid, root_uuid, depth + 1, status
    FROM descent
    JOIN nodes AS child
        ON child.session_id = descent.session_id AND child.parent_uuid = descent.uuid
)
FROM nodes LEFT JOIN descent USING (session_id, uuid)
