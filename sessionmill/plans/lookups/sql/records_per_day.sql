-- uses: records
SELECT ts::DATE AS day, count(*) AS records FROM records GROUP BY ALL
