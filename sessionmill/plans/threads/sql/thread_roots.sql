-- uses: thread_nodes
SELECT session_id, uuid, root_uuid, depth, coalesce(status, 'cyclic') AS status FROM thread_nodes
