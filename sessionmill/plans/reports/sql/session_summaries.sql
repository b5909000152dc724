-- uses: records
SELECT summary, project FROM records WHERE type = 'summary' AND summary <> '' ORDER BY path, summary
