-- uses: blocks
SELECT type AS record_type, block_type, count(*) AS blocks FROM blocks GROUP BY ALL
