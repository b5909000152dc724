SELECT
    batch_id,
    len([line FOR line IN split(prompt, e'\n') IF starts_with(line, '=== SESSION')]) AS sessions,
    count(*) OVER () AS total_batches
FROM prompt_files
