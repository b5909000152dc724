-- uses: records
SELECT insert_no, ts AS value FROM records
