-- uses: records, compact_raw_table
SELECT ts::DATE AS day, sum(copies)::BIGINT AS stored_rows
FROM records
JOIN compact_raw_table USING (insert_no)
GROUP BY ALL
