-- uses: records, load_classification
SELECT
    session_id,
    CASE sensitive_info WHEN true THEN 'sensitive' WHEN false THEN 'exported' ELSE 'unreviewed' END
        AS decision,
    count(*) AS records,
    count(*) FILTER (NOT sensitive_info) AS exported_records
FROM records
LEFT JOIN load_classification USING (session_id)
WHERE session_id <> ''
GROUP BY ALL
