-- uses: records
WITH RECURSIVE named AS (SELECT session_id, uuid, parent_uuid FROM records WHERE session_id <> ''),
links AS MATERIALIZED (
    SELECT DISTINCT
        unnest([holder.session_id, other.session_id]) AS here,
        unnest([other.session_id, holder.session_id]) AS there
    FROM named AS holder
    JOIN (SELECT session_id, unnest([uuid, parent_uuid]) AS uuid FROM named) AS other USING (uuid)
    WHERE uuid <> '' AND holder.session_id <> other.session_id
),
reach (session_id, relative) AS (
    SELECT session_id, session_id FROM named
    UNION
    SELECT session_id, there FROM reach JOIN links ON here = reach.relative
)
SELECT session_id, min(reach.relative) AS family_id, count(*) AS family_size FROM reach GROUP BY ALL
