-- uses: timed_turns
SELECT insert_no, session_id, ts, duration_ms FROM timed_turns
