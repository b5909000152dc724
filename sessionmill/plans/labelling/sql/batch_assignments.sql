-- uses: pending_digests
SELECT digest_no, session_id, place // 20 AS batch_id, place % 20 AS batch_pos FROM pending_digests
