-- uses: pending_digests
SELECT digest_no, session_id FROM pending_digests
