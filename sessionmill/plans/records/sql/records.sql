-- The last copy of each record, typed.
-- uses: keyed_rows
SELECT
    insert_no, path, data, session_id, uuid, identity,
    coalesce(nullif(regexp_extract('/' || path, '(?s).*/projects/([^/]+)/', 1), ''), path)
        AS project,
    regexp_matches(path, '(^|/)subagents/[^/]*$') AS by_subagent,
    coalesce(data ->> '$.parentUuid', '') AS parent_uuid,
    coalesce(data ->> '$.type', '') AS type,
    coalesce(data ->> '$.subtype', '') AS subtype,
    coalesce(data ->> '$.gitBranch', '') AS git_branch,
    coalesce(data ->> '$.version', '') AS version,
    coalesce(data ->> '$.message.model', '') AS model,
    coalesce(data ->> '$.summary', '') AS summary,
    coalesce(data ->> '$.display', '') AS display,
    coalesce(data ->> '$.prRepository', '') AS pr_repo,
    coalesce(try_cast(metadata AS JSON) ->> '$.user', '') AS user_name,
    coalesce(try_cast(metadata AS JSON) ->> '$.team', '') AS team,
    [
        coalesce(try_cast(regexp_extract(member, '^(-?\d+)$', 1) AS BIGINT),
                 try_cast(regexp_extract(member, '^"(\d+)"$', 1) AS BIGINT), 0)
        FOR member IN json_extract(data, [
            '$.message.usage.input_tokens', '$.message.usage.output_tokens',
            '$.message.usage.cache_read_input_tokens',
            '$.message.usage.cache_creation_input_tokens', '$.durationMs', '$.prNumber'
        ])
    ] AS numbers,
    numbers[1] AS input_tokens,
    numbers[2] AS output_tokens,
    numbers[3] AS cache_read,
    numbers[4] AS cache_creation,
    numbers[5] AS duration_ms,
    numbers[6] AS pr_number,
    CASE
        WHEN regexp_full_match(ts_text, '\d{1,14}') THEN epoch_ms(ts_text::BIGINT)
        WHEN regexp_matches(ts_text, '^\d{4}-\d\d-\d\d')
        THEN date_trunc('millisecond', timezone('UTC', try_cast(ts_text AS TIMESTAMPTZ)))
    END AS ts,
    json_extract(data, '$.message.content[*]') AS content,
    CASE
        WHEN json_type(data, '$.message.content') = 'VARCHAR' THEN data ->> '$.message.content'
        ELSE coalesce(array_to_string([
            item ->> '$.text' FOR item IN content
            IF (item ->> '$.type') = 'text' AND (item ->> '$.text') <> ''
        ], e'\n'), '')
    END AS text
FROM (FROM keyed_rows QUALIFY insert_no = max(insert_no) OVER (PARTITION BY identity))
