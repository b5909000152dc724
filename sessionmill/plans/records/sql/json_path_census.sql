-- uses: records
WITH RECURSIVE visited (insert_no, record_type, place, member) AS (
    SELECT insert_no, type, '', data::JSON FROM records
    UNION ALL
    SELECT
        insert_no,
        record_type,
        place || CASE WHEN json_type(member) = 'ARRAY' THEN '[]' ELSE '.' || child.key END,
        child.value
    FROM (FROM visited WHERE json_type(member) IN ('OBJECT', 'ARRAY')), json_each(member) AS child
)
SELECT
    record_type,
    place[2:] AS json_path,
    CASE coalesce(json_type(member), 'NULL')
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null'
        ELSE 'number'
    END AS kind,
    count(*) AS occurrences,
    count(DISTINCT insert_no) AS records
FROM visited
WHERE place <> ''
GROUP BY ALL
