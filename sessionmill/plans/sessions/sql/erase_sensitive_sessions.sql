-- uses: stored_and_loaded_items, load_classification
WITH banned AS (
    SELECT session_id FROM load_classification WHERE sensitive_info AND session_id <> ''
), echoes AS (
    SELECT entry.stored, entry.item_no
    FROM stored_and_loaded_items AS entry
    SEMI JOIN (
        FROM stored_and_loaded_items WHERE type = 'user' AND session_id IN (FROM banned)
    ) AS prompt
        ON entry.display = prompt.text
        AND entry.user_name = prompt.user_name
        AND abs(epoch_ms(entry.ts) - epoch_ms(prompt.ts)) <= 60000
    WHERE entry.session_id = '' AND entry.display <> ''
), judged AS (
    SELECT
        path,
        stored,
        echo IS NOT NULL OR coalesce(
            nullif(session_id, ''), regexp_extract(path, '([^/]*)\.jsonl$', 1)
        ) IN (FROM banned) AS goes
    FROM stored_and_loaded_items
    LEFT JOIN (SELECT *, true AS echo FROM echoes) USING (stored, item_no)
)
SELECT
    path,
    count(*) FILTER (goes AND stored) AS erased,
    count(*) FILTER (goes AND NOT stored) AS blocked,
    count(*) FILTER (NOT goes) AS remaining
FROM judged
GROUP BY path
