-- uses: load_classification, pending_digests, prepare_prompts
SELECT
    (SELECT count(*) FROM session_digests WHERE length(conversation) > 50) AS meaningful,
    (SELECT count(*) FROM load_classification) AS classified,
    (SELECT count(*) FROM pending_digests) AS remaining,
    count(*) AS batches,
    coalesce(sum(length(body)), 0)::BIGINT AS body_chars
FROM prepare_prompts
