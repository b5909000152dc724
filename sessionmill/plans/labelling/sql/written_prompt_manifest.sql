-- uses: prepare_prompts
SELECT
    batch_id,
    len([line FOR line IN split(body, e'\n') IF starts_with(line, '=== SESSION')]) AS sessions,
    count(*) OVER () AS total_batches
FROM prepare_prompts
