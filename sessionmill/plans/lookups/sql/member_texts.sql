-- uses: records
SELECT insert_no, coalesce(data ->> '$.message.role', '') AS value FROM records
