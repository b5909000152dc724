-- uses: records
SELECT insert_no, duration_ms AS value FROM records
