-- uses: records
SELECT
    insert_no,
    CASE WHEN json_type(data, '$.message.content') = 'ARRAY' THEN
        coalesce(array_to_string([coalesce(item ->> '$.type', '') FOR item IN content], ','), '')
    END AS value
FROM records
