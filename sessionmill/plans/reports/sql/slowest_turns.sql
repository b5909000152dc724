-- uses: timed_turns
SELECT project, session_id, ts, duration_ms / 1000 AS duration_sec
FROM timed_turns
ORDER BY duration_sec DESC, project, session_id, ts
LIMIT 20
