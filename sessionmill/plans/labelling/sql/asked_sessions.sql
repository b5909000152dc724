-- The ids on the marker lines of each prompt.
SELECT DISTINCT batch_id, regexp_extract(line, '(?s)^=== SESSION (.*) ===$', 1) AS session_id
FROM (SELECT batch_id, unnest(split(prompt, e'\n')) AS line FROM prompt_files)
WHERE line LIKE '=== SESSION % ==='
