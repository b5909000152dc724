-- Every element of a content array, beside its record.
-- uses: records
SELECT
    *,
    coalesce(block ->> '$.type', '') AS block_type,
    coalesce(block ->> '$.name', '') AS tool,
    coalesce(block ->> '$.input.command', '') AS command,
    coalesce(block ->> '$.input.description', '') AS description,
    coalesce(block ->> '$.input.file_path', '') AS file_path,
    coalesce(block ->> '$.input.pattern', '') AS pattern,
    coalesce(block ->> '$.input.subagent_type', '') AS subagent_type,
    coalesce(block ->> '$.input.prompt', '') AS prompt
FROM (SELECT *, unnest(content) AS block, unnest(range(len(content)))::INT AS pos FROM records)
