-- uses: records
SELECT type, count(*) AS records FROM records GROUP BY ALL
